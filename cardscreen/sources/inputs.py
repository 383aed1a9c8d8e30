"""Readers for the Parquet extracts that hold all raw inputs of the screening system."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cardscreen import schemas
from cardscreen.schemas import LONG, TEXT, schema
from cardscreen.session import apply_defaults

# Each extract is a file or folder named ``<name>.parquet``.
EXTRACT_SCHEMAS = {
    "card_transactions_stg": schema(schema(line_no=LONG), schemas.HISTORY_FILE_SCHEMA),
    "history_file_lines": schemas.FILE_LINES_SCHEMA,
    "pos_messages": schemas.MESSAGES_SCHEMA,
    "card_member": schemas.MEMBERS_SCHEMA,
    "card_member_next": schemas.MEMBERS_SCHEMA,
    "member_score": schemas.SCORES_SCHEMA,
    "member_score_next": schemas.SCORES_SCHEMA,
    "postcode_lines": schema(line_no=LONG, line_text=TEXT),
}


@dataclass(frozen=True)
class Inputs:
    """The raw inputs in ``folder``, exactly as delivered by the source systems."""

    spark: SparkSession
    folder: str

    def __post_init__(self) -> None:
        apply_defaults(self.spark)

    def _read(self, name: str) -> DataFrame:
        extract_schema = EXTRACT_SCHEMAS[name]
        return self.spark.read.schema(extract_schema).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def history(self) -> DataFrame:
        """Read the initial history file, already split into fields."""
        name = "card_transactions_stg"
        staged_df = self._read(name).withColumn("file_name", lit(name))
        return staged_df.selectExpr(schemas.STAGED_HISTORY_SCHEMA.names)

    def delivered_lines(self) -> DataFrame:
        """Read incremental history lines: corrections, missed payments and verified outcomes."""
        return self._read("history_file_lines")

    def messages(self) -> DataFrame:
        """Read the POS terminal messages as a batch DataFrame."""
        return self._read("pos_messages")

    def members(self) -> DataFrame:
        """Read the initial snapshot of the cardholder table."""
        return self._read("card_member")

    def next_members(self) -> DataFrame:
        """Read the next snapshot of the cardholder table."""
        return self._read("card_member_next")

    def scores(self) -> DataFrame:
        """Read the initial snapshot of the credit score table."""
        return self._read("member_score")

    def next_scores(self) -> DataFrame:
        """Read the next snapshot of the credit score table."""
        return self._read("member_score_next")

    def postcode_lines(self) -> DataFrame:
        """Read the raw lines of the postcode coordinates file."""
        return self._read("postcode_lines")
