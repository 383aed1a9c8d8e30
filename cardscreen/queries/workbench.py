"""Shared query setup: DataFrames, warehouses and consumers built from the raw inputs."""

from pyspark.sql import DataFrame

from cardscreen.operators.history import ledger_rows
from cardscreen.operators.messages import decode_messages
from cardscreen.operators.postcodes import get_valid_postcodes
from cardscreen.operators.profiles import build_profiles
from cardscreen.operators.scoring import score_payments
from cardscreen.plans.profiles import merge_into_profiles, refresh_profiles
from cardscreen.session import run_concurrently
from cardscreen.sources.inputs import Inputs
from cardscreen.sources.topic import FolderTopic
from cardscreen.storage.scratch import materialize, materialize_all, scratch_path
from cardscreen.storage.warehouse import Warehouse
from cardscreen.streaming.consumer import Consumer
from cardscreen.streaming.screening import start_screening


class QueryContext(Inputs):
    """The raw inputs and the tables derived from them. Nothing is cached between calls."""

    def ledger(self) -> DataFrame:
        """Return the history as unmaterialized ledger rows, for a single read."""
        return ledger_rows(self.history())

    def stored_ledger(self) -> DataFrame:
        """Return the history as materialized ledger rows, for repeated reads."""
        return materialize(self.ledger())

    def postcodes(self) -> DataFrame:
        """Return one coordinate pair per postcode."""
        return get_valid_postcodes(self.postcode_lines())

    def stored_ledger_and_postcodes(self) -> list[DataFrame]:
        """Return the ledger and postcodes, materialized for repeated reads."""
        return materialize_all(self.ledger(), self.postcodes())

    def profiles(self) -> DataFrame:
        """Build card profiles from the history."""
        return build_profiles(self.ledger(), self.members(), self.scores())

    def payments(self) -> DataFrame:
        """Decode the valid messages into payments."""
        return decode_messages(self.messages())

    def scoring_inputs(self) -> list[DataFrame]:
        """Materialize and return the payments, profiles and postcodes."""
        return materialize_all(self.payments(), self.profiles(), self.postcodes())

    def verdicts(self) -> DataFrame:
        """Return every payment with its verdict and supporting evidence."""
        return score_payments(*self.scoring_inputs())

    def empty_warehouse(self) -> Warehouse:
        """Create an empty warehouse in the scratch folder."""
        return Warehouse(self.spark, scratch_path(self.spark, "warehouse"))

    def ledger_warehouse(self) -> Warehouse:
        """Create a warehouse with the history loaded into its ledger."""
        warehouse = self.empty_warehouse()
        warehouse.upsert_ledger(self.ledger())
        return warehouse

    def store_profile_inputs(self, warehouse: Warehouse) -> None:
        """Write the ledger, members and scores to the warehouse."""
        run_concurrently(
            self.spark,
            lambda: warehouse.upsert_ledger(self.ledger()),
            lambda: warehouse.members.replace(self.members()),
            lambda: warehouse.scores.replace(self.scores()),
        )

    def idle_consumer(self) -> Consumer:
        """Create a consumer with an empty warehouse and an empty topic."""
        warehouse = self.empty_warehouse()
        return Consumer(FolderTopic(self.spark, warehouse.path("topic")), warehouse)

    def consumer(self) -> Consumer:
        """Create a consumer with an empty warehouse and all messages published to its topic."""
        consumer = self.idle_consumer()
        consumer.topic.publish(self.messages())
        return consumer

    def store_screening_tables(
        self, warehouse: Warehouse, with_ledger: bool = True
    ) -> None:
        """Write profiles and postcodes. The ledger is optional for jobs that never read it."""

        def write_profiles() -> None:
            if with_ledger:
                self.store_profile_inputs(warehouse)
                refresh_profiles(warehouse)
            else:
                merge_into_profiles(self.profiles(), warehouse, through=0)

        run_concurrently(
            self.spark,
            write_profiles,
            lambda: warehouse.postcodes.replace(self.postcodes()),
            warehouse.declare_screening,
        )

    def idle_screening_consumer(self) -> Consumer:
        """Create a consumer with the screening tables loaded and an empty topic."""
        consumer = self.idle_consumer()
        self.store_screening_tables(consumer.warehouse)
        return consumer

    def screening_consumer(
        self,
        messages: DataFrame | None = None,
        with_ledger: bool = True,
        min_batches: int = 3,
    ) -> Consumer:
        """Create a consumer ready to screen ``messages`` (all input messages by default)."""
        consumer = self.idle_consumer()
        messages_to_publish = self.messages() if messages is None else messages
        run_concurrently(
            self.spark,
            lambda: self.store_screening_tables(consumer.warehouse, with_ledger),
            lambda: consumer.topic.publish(messages_to_publish, min_batches),
        )
        return consumer

    def screened_warehouse(self, with_ledger: bool = True) -> Warehouse:
        """Run the screening stream over all messages and return the resulting warehouse."""
        consumer = self.screening_consumer(with_ledger=with_ledger)
        start_screening(consumer).awaitTermination()
        return consumer.warehouse
