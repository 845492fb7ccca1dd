"""Data lake table definitions, including partitioning and sort order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from hirelake.operators.analytics import monitor_order, trends_order
from hirelake.schemas import PUBLICATION_MONTH
from hirelake.sources.checkpoints import ENTRY_KIND_COLUMN, CheckpointStore
from hirelake.sources.table import Table
from hirelake.sources.targets import SERVING_PARTITION, TableTarget


class Lake:
    """Catalog of all tables under one root directory.

    To seed a table with existing rows, pass a DataFrame by table name, as in ``Lake(spark, root, raw=df)``.
    """

    def __init__(self, spark: SparkSession, root: str, **initial: DataFrame):
        self.spark = spark
        self.root = root
        self.tables: dict[str, Table] = {}

        def register_table(
            name: str, *partition_by: str, sort_by: Sequence[Column | str] = ()
        ) -> Table:
            self.tables[name] = Table(
                spark, f"{root}/{name}", partition_by, sort_by, initial.pop(name, None)
            )
            return self.tables[name]

        self.raw = register_table("raw", "load_date")
        self.checkpoints = CheckpointStore(
            register_table("checkpoints", ENTRY_KIND_COLUMN)
        )
        self.unreadable_files = register_table("unreadable_files")
        self.clean = register_table("clean", *PUBLICATION_MONTH)
        self.clean_recipes = register_table("clean_recipes", "load_date")
        self.clean_report = register_table("clean_report")
        self.posting_dimension = register_table("posting_dimension", *PUBLICATION_MONTH)
        self.skills_monitor = register_table(
            "skills_monitor", "reference_date", sort_by=monitor_order()
        )
        self.market_trends = register_table(
            "market_trends", *PUBLICATION_MONTH, sort_by=trends_order()
        )
        self.serving = TableTarget(register_table("serving", SERVING_PARTITION))
        self.set_aside = register_table("set_aside")
        self.search_index = register_table(
            "search_index", sort_by=["word", "posting_id"]
        )
        self.stem_index = register_table(
            "stem_positions", SERVING_PARTITION, sort_by=["stem", "posting_id"]
        )

        # Maintained by the machine learning jobs.
        self.area_model = register_table("area_model")
        self.seniority_model = register_table("seniority_model")
        self.segments = register_table("segments")

        # Maintained by the streaming jobs.
        self.publications = register_table("publications", "load_date")
        self.latest_raw = register_table("latest_raw", "load_date")
        self.latest_tags = register_table("latest_tags", "load_date")
        self.live_skills_monitor = register_table("live_skills_monitor")
        self.postings_per_company = register_table(
            "postings_per_company", *PUBLICATION_MONTH
        )
        self.high_water_marks = register_table("high_water_marks")
        self.ingest_volume = register_table("ingest_volume", "window_month")

        if initial:
            raise ValueError(f"a lake has no table named {', '.join(initial)}")

    def stream_checkpoint(self, job: str) -> str:
        return f"{self.root}/stream_checkpoints/{job}"
