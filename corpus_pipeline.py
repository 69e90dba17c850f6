"""Five-stage pipeline that converts raw documents into token files for training."""

from pyspark.sql import DataFrame, SparkSession

from paceline.llm import stages

STAGES = [
    ("quality", stages.keep_quality),
    ("near_duplicates", stages.drop_near_duplicates),
    ("decontamination", stages.drop_contaminated),
    ("mixing", stages.mix),
    ("token_export", stages.export_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and list those exported to the token files.

    Each stage's output is written as Parquet and read back as the next stage's input.
    """
    return stages.run_stages(spark, STAGES, sf_dir)
