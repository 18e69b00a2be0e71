"""Bronze, Silver and Gold snapshots of country-by-year emissions, built with PySpark."""

from emberlake.model import Star
from emberlake.operators.quality import QualityError
from emberlake.plans.bronze import ingest_downloads, ingest_files, ingest_urls
from emberlake.plans.gold import backfill_gold, run_gold
from emberlake.plans.medallion import catch_up, run_downloads, run_files
from emberlake.plans.silver import backfill_silver, roll_back, run_silver, to_silver
from emberlake.session import get_session
from emberlake.sources.dates import NoSnapshotError
from emberlake.sources.lake import Lake

__all__ = [
    "Lake",
    "NoSnapshotError",
    "QualityError",
    "Star",
    "backfill_gold",
    "backfill_silver",
    "catch_up",
    "get_session",
    "ingest_downloads",
    "ingest_files",
    "ingest_urls",
    "roll_back",
    "run_downloads",
    "run_files",
    "run_gold",
    "run_silver",
    "to_silver",
]
