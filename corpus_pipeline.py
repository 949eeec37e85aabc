"""From raw documents to packed training sequences, in five stages.

Every stage takes ``(spark, docs, sf_dir)``: the session, the previous stage's output, and the input
table directory. All but the last preserve the schema of ``docs``. Edge cases are handled as
documented in ``kickabout.llm`` and in each operator.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from kickabout.llm import mixing, packing, sanitisation, simhash, toxicity
from kickabout.llm.corpus import read_table
from kickabout.llm.queries import SOURCE_WEIGHTS
from kickabout.llm.tokens import default_tokenizer_file
from kickabout.session import build_session
from kickabout.sources.scratch import new_scratch_path, scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train on ``labels`` and drop documents scoring at or above their language's threshold."""
    classifier = toxicity.train_classifier(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.drop_toxic(docs, classifier)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id per SimHash cluster, also deduplicating identical rows and empty texts."""
    return simhash.drop_near_duplicates(
        docs, simhash.SHINGLE_WORDS, simhash.MAX_DISTANCE
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask identifiers and the terms that reveal them, without dropping any rows."""
    return sanitisation.sanitise(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source weight; each document appears 0, 1 or 2 times with its original id."""
    queue = mixing.build_fair_queue(docs, mixing.cyclic_weights(docs, SOURCE_WEIGHTS))
    return mixing.select_mixed_documents(docs, queue)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's chunks with their token ids and positions in the packed sequences."""
    return packing.pack_documents(docs, default_tokenizer_file())


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("personal_data", mask_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output.

    Each stage writes Parquet to ``target/<stage name>``, which must not exist, and the next stage
    reads it back. ``target`` defaults to a new directory in the shared scratch space.
    """
    target = target or new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(f"{target}/{name}")
        docs = spark.read.parquet(f"{target}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "source", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("target", help="folder that receives each stage's table")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.source, args.target)


if __name__ == "__main__":
    main()
