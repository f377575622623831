"""Catalog of the bank's source tables, resolved by name."""

from collections.abc import Mapping
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from counthouse.session import configure_session
from counthouse.sources import schemas
from counthouse.sources.folder import Folder

CHANGE_FEED_TABLE = "bank_changes"
STACKED_LOOKUPS_TABLE = "lookup_lists"
FILES_PER_BATCH = 1000
BYTES_PER_TASK = 128 * 1024 * 1024

# Sources that are read from another table unless their location is overridden.
TABLE_ALIASES = {"operacoes_credito_cp_global_histo": "operacoes_credito_cp_histo"}


class Sources:
    """Reads each source from `<root>/<name>.parquet`, a file or a folder.

    `locations` overrides the path of individual source or lookup tables. Creating an instance
    also applies the required session settings.
    """

    def __init__(
        self, spark: SparkSession, root: str, locations: Mapping[str, str] | None = None
    ):
        self.spark = configure_session(spark)
        self.root = str(root).rstrip("/")
        self.locations = dict(locations or {})

    def path(self, name: str) -> str:
        if name in self.locations:
            return self.locations[name].rstrip("/")
        if name in TABLE_ALIASES:
            return self.path(TABLE_ALIASES[name])
        return f"{self.root}/{name}.parquet"

    def _read(self, name: str, columns: schemas.Columns) -> DataFrame:
        return self.spark.read.schema(schemas.to_ddl(columns)).parquet(self.path(name))

    def table(self, name: str) -> DataFrame:
        return self._read(name, schemas.TABLE_SCHEMAS[name])

    def lookup(self, name: str) -> DataFrame:
        columns = schemas.LOOKUP_SCHEMAS[name]
        if name in self.locations:
            return self._read(name, columns)
        lookups_df = self._read(
            STACKED_LOOKUPS_TABLE, {"list_name": "string", **columns}
        )
        return lookups_df.where(col("list_name") == name).drop("list_name")

    def stream(self, name: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
        """Stream a table from the beginning, reading at most `files_per_batch` files per micro-batch."""
        parent, _, basename = self.path(name).rpartition("/")
        return (
            self.spark.readStream.schema(
                schemas.to_ddl(schemas.TABLE_SCHEMAS[name])
            ).option("maxFilesPerTrigger", files_per_batch)
            # A plain path must be a folder, while a glob may also match a single file.
            .parquet(f"{parent}/{{{basename}}}")
        )

    def messages(self) -> DataFrame:
        """Read the change feed, one row per message."""
        return self._spread(self.table(CHANGE_FEED_TABLE))

    def message_stream(self, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
        return self._spread(self.stream(CHANGE_FEED_TABLE, files_per_batch))

    def _spread(self, messages_df: DataFrame) -> DataFrame:
        """Repartition a feed with few small files across all cores; JSON parsing costs more than the shuffle."""
        num_cores = self.spark.sparkContext.defaultParallelism
        file_sizes = list(
            islice(
                Folder(self.spark, self.path(CHANGE_FEED_TABLE)).file_sizes(), num_cores
            )
        )
        needs_repartition = (
            len(file_sizes) < num_cores and sum(file_sizes) < num_cores * BYTES_PER_TASK
        )
        return (
            messages_df.repartition(num_cores, "msg_id")
            if needs_repartition
            else messages_df
        )

    def operational(self, table: str) -> DataFrame:
        """Read an operational database table: customers, accounts or transactions."""
        return self.table(f"bank_{table}")

    def customers(self) -> DataFrame:
        return self.operational("customers")

    def accounts(self) -> DataFrame:
        return self.operational("accounts")

    def transactions(self) -> DataFrame:
        return self.operational("transactions")

    def transaction_stream(self, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
        return self.stream("bank_transactions", files_per_batch)

    def loans(self) -> DataFrame:
        """Read the loan history, one row per operation, holder and reporting date."""
        return self.table("operacoes_credito_cp_histo")

    def global_loans(self) -> DataFrame:
        """Read the bank-wide loan history, used to count installments."""
        return self.table("operacoes_credito_cp_global_histo")

    def unit_branches(self) -> DataFrame:
        """Read the responsible branch for each client unit and reporting date."""
        return self.table("nuc_histo")

    def preapprovals(self) -> DataFrame:
        return self.table("preaprovados_nic_limites_histo")

    def units(self) -> DataFrame:
        """Read all client units."""
        return self.table("a_resumo_nuc_fm")

    def margins(self) -> DataFrame:
        return self.table("operacoes_margens_histo")

    def risk_weights(self) -> DataFrame:
        return self.table("rentabilidade_be_rwa_histo")

    def commissions(self) -> DataFrame:
        return self.table("comissoes_consolidada_histo")
