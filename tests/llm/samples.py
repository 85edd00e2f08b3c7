"""Made-up texts for the tests."""

import random
import re

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, score string, n_words int"  # the last two clash with result names


def prose(rng: random.Random, words: int) -> str:
    syllables = "ka lo mi ren ta su vel or in ba é".split()
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words))


def documents(spark: SparkSession, texts: list) -> DataFrame:
    return spark.createDataFrame([(i, t, "x", 0) for i, t in enumerate(texts)], SCHEMA)


def odd_texts() -> list:
    """Null, empty, blank, one word, repeated rows, a long word and a long text."""
    rng = random.Random(5)
    long = prose(rng, 30_000)
    return [None, "", " \n\t ", "word", "word", "a" * 50_000, long, long, "two words", "ÀÉ 漢字 \U0001F600 end"]


def words(text, pattern: str) -> list[str]:
    return re.findall(pattern, re.sub("[A-Z]+", lambda m: m.group().lower(), text or ""))
