"""Batch inference over a DataFrame of prompts with a user-supplied language model."""

import math
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, sha2, when

from holdfast.sources.storage import exists, materialize

# Maps a prompt to a reply. It is called from multiple threads on the executors and must be picklable.
LanguageModel = Callable[[str], str]

_REPLY_SCHEMA = "digest string, reply string, error string"


def complete_prompts(
    prompts: DataFrame,
    model: LanguageModel,
    cache_path: str,
    prompts_per_task: int = 200,
    max_concurrency: int = 8,
) -> DataFrame:
    """Replace the `prompt` column with the model's `reply`, or an `error` if the call failed or returned a non-string.

    Calls cost money, so replies are cached in the directory `cache_path`, which must not be shared between models.
    Null prompts and prompts with a cached reply are skipped. A task retry repeats about `prompts_per_task` calls.
    """
    spark = prompts.sparkSession

    def call_model(prompt: str) -> tuple[str | None, str | None]:
        try:
            reply = model(prompt)
            if not isinstance(reply, str):
                raise TypeError(f"the reply is {type(reply).__name__}, not text")
            return _sanitize_utf8(reply), None
        except Exception as exc:
            return None, _sanitize_utf8(f"{type(exc).__name__}: {exc}")

    def complete_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with ThreadPoolExecutor(max_concurrency) as pool:
            for batch in batches:
                yield pd.DataFrame(
                    pool.map(call_model, batch.prompt), columns=["reply", "error"]
                ).assign(digest=batch.digest)

    def read_cache() -> DataFrame:
        return spark.read.schema(_REPLY_SCHEMA).parquet(
            *([cache_path] if exists(spark, cache_path) else [])
        )

    prompts = materialize(prompts.withColumn("digest", sha2("prompt", 256)))
    uncached_prompts = prompts.join(
        read_cache().dropna(subset="reply"), "digest", "left_anti"
    )
    uncached_prompts = materialize(
        uncached_prompts.select("digest", "prompt").dropna().distinct()
    )
    if num_partitions := math.ceil(uncached_prompts.count() / prompts_per_task):
        uncached_prompts.repartition(num_partitions, "digest").mapInPandas(
            complete_partition, _REPLY_SCHEMA
        ).write.parquet(cache_path, mode="append")
    error = when(count("reply") == 0, F.max("error"))
    results = (
        read_cache()
        .groupBy("digest")
        .agg(F.max("reply").alias("reply"), error.alias("error"))
    )
    return prompts.drop("prompt").join(results, "digest", "left").drop("digest")


def _sanitize_utf8(text: str) -> str:
    return text.encode(errors="replace").decode()
