"""Turn a collection of documents into a training mix.

Documents in unknown languages, all but one of each class of near copies and
those with benchmark passages go; personal data is masked; sources are
repeated to their weights. Each stage is stored before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagweave.llm import contamination, language, mixing, near_copies, personal_data
from tagweave.llm.common import written
from tagweave.sources.tables import read_table


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a recognised language."""
    return language.keep_known_languages(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near copies."""
    return near_copies.keep_one_of_each(docs)


def uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of table benchmark."""
    return contamination.remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data masked."""
    return personal_data.mask_personal_data(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated to their source's weight, in random order."""
    return mixing.mix_sources(docs)


STAGES = [
    ("known languages", known_languages),
    ("one of each class of near copies", one_of_each),
    ("without benchmark passages", uncontaminated),
    ("personal data masked", without_personal_data),
    ("mixed to source weights", mixed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to table documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
