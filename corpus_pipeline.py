"""Pipeline that turns raw documents into packed training sequences.

Stage order matters. Toxic documents are filtered first so that none is chosen as the representative of a duplicate
group. Near-duplicate documents are removed before repeated lines; otherwise line deduplication would leave their
differences behind as fragments. Secret redaction is the last edit, so the scanned text is exactly what gets packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stallwise.llm import stages

STAGES = [
    ("toxicity", stages.drop_toxic),
    ("simhash_near_dedup", stages.keep_one_per_group),
    ("substring_dedup", stages.cut_repeated_lines),
    ("secret_scans", stages.redact),
    ("best_fit_packing", stages.pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean the documents in the corpus directory ``sf_dir`` and return the packed position of each remaining chunk.

    Null and blank texts are near duplicates of each other, so one is kept, as a chunk containing only the end-of-text
    marker. Duplicate rows are deduplicated, long texts are not truncated and extra columns are ignored. Empty input
    returns an empty result.
    """
    return stages.run_stages(spark, sf_dir, STAGES)
