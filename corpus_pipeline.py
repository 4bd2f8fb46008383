"""Build a sharded training corpus from raw documents in five stages.

Each stage takes (spark, docs, sf_dir), where `sf_dir` contains the `labels` and `benchmark` tables.
It processes the full output of the previous stage, which is also used to train any models. All
stages but the last preserve their input columns. Null text is treated as empty, and empty input
produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from contractlake.llm.decontamination import drop_contaminated
from contractlake.llm.mixing import resample_to_mixture
from contractlake.llm.queries import (
    MIXTURE,
    NUM_SHARDS,
    TOXICITY_THRESHOLD,
    domain_model,
    toxicity_model,
)
from contractlake.llm.sharding import assign_shards
from contractlake.llm.simhash import drop_near_duplicates
from contractlake.llm.toxicity import drop_toxic
from contractlake.sources.deliveries import Deliveries
from contractlake.sources.scratch import IterationCheckpoints


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Without labels, only common insults are detected."""
    return drop_toxic(docs, toxicity_model(docs, sf_dir), TOXICITY_THRESHOLD)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-ID document in each near-duplicate cluster. Empty texts form one cluster."""
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, Deliveries(spark, sf_dir).table("benchmark"))


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample documents to match each domain's target share of tokens."""
    return resample_to_mixture(docs, domain_model(docs, sf_dir), MIXTURE)


def split_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document a `shard` and a `slot` within it, replacing those columns if present."""
    return assign_shards(docs, NUM_SHARDS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_to_targets),
    ("sharding", split_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`.

    Each result is checkpointed as Parquet in the shared directory until the next one is written.
    """
    docs = Deliveries(spark, sf_dir).table("documents")
    checkpoints = IterationCheckpoints("corpus")
    for _, stage in STAGES:
        docs = checkpoints.store(stage(spark, docs, sf_dir))
    return docs
