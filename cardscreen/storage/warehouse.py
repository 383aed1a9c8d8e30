"""The screening system's stored tables."""

import hashlib
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit
from pyspark.sql.types import StructType

from cardscreen import schemas
from cardscreen.functions.times import utc_month
from cardscreen.operators.history import latest_per_payment
from cardscreen.operators.keyed import anti_join
from cardscreen.operators.limits import ranking_sql
from cardscreen.operators.profiles import KEPT, update_positions
from cardscreen.operators.timelines import group_row_limit
from cardscreen.schemas import DATE, INT, LEDGER_KEY, SCREENING_ORDER, schema
from cardscreen.session import apply_defaults
from cardscreen.storage import catalog, views
from cardscreen.storage.files import Folder
from cardscreen.storage.logs import BatchLog, UpsertLog
from cardscreen.storage.scratch import materialize
from cardscreen.storage.tables import (
    MonthlyTable,
    Table,
    Version,
    in_months,
    get_distinct_months,
)

RANKED_VIEW = "ranked_transactions"

_MONTHLY_LEDGER_SCHEMA = schema(schemas.LEDGER_SCHEMA, month=DATE)


def get_last_included_batch(version: Version | None) -> int:
    """Return the number of the last screened batch merged into a table version."""
    return int(version.note) if version else 0


def as_ledger_rows(df: DataFrame) -> DataFrame:
    """Project payments to the stored ledger's schema."""
    seq = col("seq") if "seq" in df.columns else lit(None).cast("long")
    enriched_df = df.withColumns({"seq": seq, "month": utc_month("transaction_dt")})
    return enriched_df.selectExpr(_MONTHLY_LEDGER_SCHEMA.names)


class Warehouse:
    """All tables under one location, registered in one catalog database.

    The screening stream makes a single write per batch, to ``screened``. That write serves as both
    the ledger upsert and the profile position update: :meth:`ledger` and :meth:`profiles` merge
    pending batches with their stored tables on read. Batch jobs compact those batches into a table
    whenever they rewrite it. The ``ledger`` and ``profiles`` views provide the same merge-on-read
    behavior for SQL sessions.
    """

    def __init__(
        self, spark: SparkSession, location: str, database: str | None = None
    ) -> None:
        self.spark = apply_defaults(spark)
        root = Folder(spark, location)
        self.location = root.path
        self.database = (
            database or f"cards_{hashlib.sha256(root.uri.encode()).hexdigest()[:12]}"
        )
        catalog.register_database(spark, self.database, root)
        self._definitions: dict[Callable, str] = {}

        self.members = self.table("card_member", schemas.MEMBERS_SCHEMA)
        self.scores = self.table("member_score", schemas.SCORES_SCHEMA)
        self.postcodes = self.table("postcodes", schemas.POSTCODES_SCHEMA)
        self.postcode_rejects = self.table(
            "postcode_rejects", schemas.POSTCODE_REJECTS_SCHEMA
        )
        self.staged_history = self.table(
            "staged_history", schemas.STAGED_HISTORY_SCHEMA
        )
        self.history_rejects = self.table(
            "history_rejects", schemas.HISTORY_REJECTS_SCHEMA
        )
        self.ledger_table = MonthlyTable(
            spark,
            self.path("ledger"),
            _MONTHLY_LEDGER_SCHEMA,
            self.name("stored_ledger"),
        )
        self.archive = self.monthly_table("ledger_archive", _MONTHLY_LEDGER_SCHEMA)
        self.profile_table = Table(
            spark, self.path("profiles"), schemas.STORED_PROFILES_SCHEMA
        )
        self.screened = BatchLog(
            spark,
            self.path("screened"),
            schemas.SCREENED_MESSAGES_SCHEMA,
            catalog_name=self.name("screened"),
        )
        self.last_verdicts = UpsertLog(
            spark,
            self.path("last_verdicts"),
            schemas.LAST_VERDICTS_SCHEMA,
            schemas.LAST_VERDICT_KEY,
        )

    def path(self, *parts: str) -> str:
        """Return a path under the warehouse location."""
        return "/".join([self.location, *parts])

    def name(self, table: str) -> str:
        """Return the qualified catalog name of a table or view in this warehouse."""
        return f"{self.database}.{table}"

    def table(self, name: str, table_schema: StructType) -> Table:
        """Return a warehouse table that is fully overwritten on each write."""
        return Table(self.spark, self.path(name), table_schema, self.name(name))

    def monthly_table(self, name: str, table_schema: StructType) -> MonthlyTable:
        """Return a warehouse table that is overwritten by month partition."""
        return MonthlyTable(self.spark, self.path(name), table_schema, self.name(name))

    def declare(self) -> None:
        """Create any missing catalog entries without modifying stored data."""
        for table in vars(self).values():
            if isinstance(table, Table) and table is not self.screened:
                table.declare()
        self.declare_screening()
        self.declare_ranking()

    def declare_screening(self) -> None:
        """Register the ``screened`` table and its dependent views if they do not exist."""
        # Once the table is registered, only its writer updates the catalog entry.
        if catalog.is_registered(self.spark, self.name("verdicts")):
            return
        self.screened.declare()
        self._declare_ledger_view()
        self.declare_profiles()
        database = catalog.quote_identifier(self.database)
        for view_fn in (views.message_rejects, views.verdicts):
            catalog.register_view(
                self.spark, self.name(view_fn.__name__), view_fn(database)
            )

    def declare_ranking(self) -> None:
        """Register the view that ranks genuine ledger rows per card if it does not exist."""
        if not catalog.is_registered(self.spark, self.name("ledger")):
            self._declare_ledger_view()
        if not catalog.is_registered(self.spark, self.name(RANKED_VIEW)):
            ledger_name = catalog.quote_identifier(self.name("ledger"))
            ranking_query = ranking_sql(ledger_name, group_row_limit(self.spark))
            catalog.register_view(self.spark, self.name(RANKED_VIEW), ranking_query)

    def declare_profiles(self) -> None:
        """Register the ``profiles`` view over the current version of the profile table."""
        table = self.profile_table
        # Other sessions cache an unpartitioned table's file listing, so use a single partition.
        catalog_entry = (
            self.name("stored_profiles"),
            schema(table.layout, part=INT),
            table.folder,
        )
        with catalog.CATALOG_LOCK:
            partition_paths = {0: version.path} if (version := table.current()) else {}
            catalog.register_partitioned_table(
                self.spark, *catalog_entry, "part", partition_paths
            )
            self._declare_view(views.profiles, version)

    def _declare_ledger_view(self) -> None:
        with catalog.CATALOG_LOCK:
            if not catalog.is_registered(self.spark, self.ledger_table.catalog_name):
                self.ledger_table.declare()
            self._declare_view(views.ledger, self.ledger_table.current())

    def _declare_view(
        self, view_fn: Callable[[str, int | None], str], version: Version | None
    ) -> None:
        has_stream = catalog.is_registered(self.spark, self.screened.catalog_name)
        if not has_stream and self.screened.current():
            self.screened.declare()
            has_stream = True
        last_included_batch = get_last_included_batch(version) if has_stream else None
        definition = view_fn(
            catalog.quote_identifier(self.database), last_included_batch
        )
        if self._definitions.get(view_fn) != definition:
            catalog.register_view(self.spark, self.name(view_fn.__name__), definition)
            self._definitions[view_fn] = definition

    def require_screening_tables(self) -> None:
        """Raise ``FileNotFoundError`` if the profiles or postcodes have not been loaded.

        Without them, every payment would be declined or no distances could be computed.
        """
        for table in (self.profile_table, self.postcodes):
            if table.current() is None:
                raise FileNotFoundError(f"load {table.folder.path} before screening")

    def verdicts(self, after: int = 0, through: int | None = None) -> DataFrame:
        """Return one streamed verdict per valid message, optionally limited to a batch range."""
        scored_df = self.screened.read(after, through).filter(isnull("reject_reason"))
        return scored_df.selectExpr(*schemas.STREAMED_VERDICTS_SCHEMA.names, "batch_no")

    def message_rejects(self) -> DataFrame:
        """Return the messages that the stream could not score, with their reject reasons."""
        rejected_df = self.screened.read().filter(isnotnull("reject_reason"))
        return rejected_df.select(*schemas.MESSAGE_REJECTS_SCHEMA.names)

    def ledger(self, through: int | None = None) -> DataFrame:
        """Return the latest row for each loaded or streamed payment, as of batch ``through``."""
        return self._ledger_and_streamed_months(through)[0]

    def whole_ledger(self, through: int | None = None) -> DataFrame:
        """Union :meth:`ledger` with the archive, preferring the live row when a key is in both."""
        through = self.screened.last_batch_no() if through is None else through
        live_df = self.ledger(through)
        archived_months = list(self.archive.month_folders())
        if not archived_months:
            return live_df
        pending_df = self.verdicts(
            get_last_included_batch(self.ledger_table.current()), through
        )
        combined_df = self.ledger_table.read().unionByName(as_ledger_rows(pending_df))
        overrides_df = combined_df.filter(in_months(archived_months))
        return live_df.unionByName(
            anti_join(self.archive.read(), overrides_df, LEDGER_KEY)
        )

    def _ledger_and_streamed_months(
        self, through: int | None
    ) -> tuple[DataFrame, list[date]]:
        last_included_batch = get_last_included_batch(self.ledger_table.current())
        stored_df = self.ledger_table.read()
        if self.screened.last_batch_no() <= last_included_batch:
            return stored_df, []
        pending_df = self.verdicts(last_included_batch, through)
        streamed_df = as_ledger_rows(pending_df)
        streamed_months = get_distinct_months(streamed_df)
        updates_df = as_ledger_rows(latest_per_payment(pending_df, *SCREENING_ORDER))
        if overlapping_months := sorted(
            self.ledger_table.month_folders().keys() & streamed_months
        ):
            in_overlap = in_months(overlapping_months)
            unchanged_df = anti_join(
                stored_df.filter(in_overlap), streamed_df.filter(in_overlap), LEDGER_KEY
            )
            stored_df = stored_df.filter(~in_overlap).unionByName(unchanged_df)
        return stored_df.unionByName(updates_df), streamed_months

    def upsert_ledger(
        self, df: DataFrame | None = None, months: list[date] | None = None
    ) -> None:
        """Upsert streamed verdicts and then ``df``, rewriting only the affected month partitions.

        If ``df`` is cheap to recompute, pass its ``months`` to avoid materializing it.
        """
        through = self.screened.last_batch_no()
        ledger_df, streamed_months = self._ledger_and_streamed_months(through)
        if df is None and not streamed_months:
            return
        if df is None:
            merged_df = ledger_df.filter(in_months(streamed_months))
        elif not streamed_months and not self.ledger_table.month_folders():
            merged_df = as_ledger_rows(df)
        else:
            updates_df = as_ledger_rows(df)
            if months is None:
                months = get_distinct_months(updates_df := materialize(updates_df))
            affected_df = ledger_df.filter(in_months(streamed_months + months))
            merged_df = updates_df.unionByName(
                anti_join(affected_df, updates_df, LEDGER_KEY)
            )
        self.ledger_table.replace_months(merged_df, note=str(through))
        self._declare_ledger_view()

    def rewrite_ledger(self, months: list[date], df: DataFrame) -> None:
        """Overwrite the given ledger months from ``df``, clearing any that have no rows in it."""
        note = str(get_last_included_batch(self.ledger_table.current()))
        self.ledger_table.replace_months(
            df.filter(in_months(months)), note, even_if_empty=months
        )

    def profiles(self, through: int | None = None) -> DataFrame:
        """Return each card's profile with its latest position, as of batch ``through``."""
        return self._profiles(self.profile_table.current(), through)

    def _profiles(self, version: Version | None, through: int | None) -> DataFrame:
        stored_df = self.profile_table.read_version(version).drop("profile_version")
        last_included_batch = get_last_included_batch(version)
        if self.screened.last_batch_no() <= last_included_batch:
            return stored_df
        return update_positions(
            stored_df, self.verdicts(last_included_batch, through), *SCREENING_ORDER
        )

    def screening_tables_before(self, batch_no: int) -> tuple[DataFrame, DataFrame]:
        """Return the profiles and postcodes as of a batch's start, falling back to the latest."""
        verdicts_df = self.verdicts(after=batch_no - 1).filter("profile_version > 0")
        versions = (
            verdicts_df.orderBy("batch_no")
            .select("profile_version", "postcode_version")
            .first()
        )
        if versions is None:
            return self.profiles(), self.postcodes.read()
        profiles_df = self._profiles(
            self.profile_table.version(versions.profile_version), batch_no - 1
        )
        return profiles_df, self.postcodes.read_version(
            self.postcodes.version(versions.postcode_version)
        )

    def replace_profiles(self, profiles_df: DataFrame, through: int) -> None:
        """Publish ``profiles_df``, whose positions are current as of batch ``through``."""
        versioned_df = profiles_df.withColumn(
            "profile_version", lit(self.profile_table.next_number())
        )
        self.profile_table.replace(versioned_df, note=str(through))
        self.declare_profiles()

    def store_positions(self) -> None:
        """Compact the stream's pending position updates into the profile table."""
        through = self.screened.last_batch_no()
        if through > get_last_included_batch(self.profile_table.current()):
            self.replace_profiles(
                self.profiles(through).withColumn("change", lit(KEPT)), through
            )
