"""Merge mistyped lot codes into a canonical code to avoid duplicate harvests and missing weather.

Codes identify the same lot if they differ only in surrounding spaces and ASCII letter case.
"""

from functools import partial
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, translate, trim

from contractlake.contracts import Contract
from contractlake.functions.columns import column
from contractlake.operators.cleaning import ARRIVAL_ORDER_COLUMNS, deduplicate
from contractlake.operators.combine import union_all
from contractlake.operators.enrich import build_gold_rows
from contractlake.operators.sieve import split_by_bloom_filter
from contractlake.session import run_concurrently
from contractlake.sources.lake import Lake
from contractlake.sources.merge import delete_and_insert
from contractlake.sources.scratch import materialize, staged
from contractlake.sources.table import Table


def merge_lot_codes(lake: Lake) -> DataFrame:
    """Correct lot codes in silver and gold, and return each replaced `lote` with its `right_lote`.

    The canonical code is the variant with the most silver rows, with ties going to the lowest code.
    Rows that end up sharing a key are deduplicated as in cleaning, and gold is recomputed for the
    merged lots in every season already in gold. Partitions without a merged lot are not rewritten.

    Gold is corrected first so that an interrupted run is safe to retry: unfinished work still shows
    as incorrect codes in silver, and the canonical code can only have gained rows.
    """
    tables = (
        lake.silver(lake.harvests.name),
        lake.silver(lake.weather.name),
        lake.gold(),
    )
    for table in tables:
        table.finish_rewrites()
    harvests, weather, gold = (table.read(all_columns=True) for table in tables)
    code_mapping = materialize(_lot_code_variants([harvests, weather], gold))

    def join_code_mapping(df: DataFrame) -> DataFrame:
        # If the mapping is too large to broadcast, a plain join would shuffle the whole table.
        candidates, _ = split_by_bloom_filter(df, code_mapping, ["lote"])
        return candidates.join(code_mapping, "lote")

    def canonicalize_lots(df: DataFrame, contract: Contract) -> DataFrame:
        remapped = join_code_mapping(df).withColumn("lote", col("right_lote"))
        return deduplicate(remapped.select(*map(column, df.columns)), contract)

    def replace_merged_lots(
        table: Table, existing: DataFrame, incoming: DataFrame
    ) -> None:
        delete_and_insert(
            table, existing, join_code_mapping(existing), ["lote"], incoming
        )

    with (
        staged(canonicalize_lots(harvests, lake.harvests)) as new_harvests,
        staged(canonicalize_lots(weather, lake.weather)) as new_weather,
    ):
        season = lake.harvests.season_column
        published = new_harvests.join(
            gold.select(column(season)).distinct(), season, "left_semi"
        )
        with staged(
            build_gold_rows(published.drop(*ARRIVAL_ORDER_COLUMNS), new_weather)
        ) as new_gold:
            replace_merged_lots(lake.gold(), gold, new_gold)
        silver_updates = zip(tables, (harvests, weather), (new_harvests, new_weather))
        run_concurrently(
            lake.spark,
            *[partial(replace_merged_lots, *args) for args in silver_updates],
        )
    return code_mapping.filter(col("lote") != col("right_lote"))


def _lot_code_variants(silver_dfs: list[DataFrame], gold: DataFrame) -> DataFrame:
    """For lots with several codes, map each code (including the canonical one) to `right_lote`."""
    silver_codes = [
        df.select("lote", lit(True).alias("in_silver")) for df in silver_dfs
    ]
    variants = (
        union_all([*silver_codes, gold.select("lote")])
        .filter(col("lote").isNotNull())
        .groupBy("lote")
        .agg(count("in_silver").alias("rows"))
        .withColumn("lot", translate(trim("lote"), ascii_uppercase, ascii_lowercase))
    )
    variants = materialize(variants)
    lots = variants.groupBy("lot").agg(
        F.min(struct(-col("rows"), "lote"))["lote"].alias("right_lote"),
        ((count("*") > 1) & (F.sum("rows") > 0)).alias("is_split"),
    )
    return variants.join(lots.filter("is_split"), "lot").select("lote", "right_lote")
