"""Document toxicity scoring with a subsequence-kernel support vector machine.

The model is trained on a bounded sample of labelled texts and holds only a few hundred words and
weights. It is shipped with each task, so every sentence is scored without shuffling the texts.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length, xxhash64

from carryover.llm.arrays import whole
from carryover.llm.frames import column, pack_record, unpack_record
from carryover.llm.kernel_svm import ToxicityModel, TrainingOptions, fit_model
from carryover.llm.texts import make_text_udf
from carryover.runtime import apply_default_conf

DEFAULT_TRAINING_OPTIONS = TrainingOptions()


def _sample_labelled_texts(
    texts: DataFrame, labels: DataFrame, options: TrainingOptions
) -> pa.Table:
    """Collect a seeded sample of ``text`` stratified by ``toxic``, shuffling only sampled texts."""
    deduped_labels = labels.dropna().groupBy("key").agg(F.max("toxic").alias("toxic"))
    hashed = deduped_labels.withColumn("draw", xxhash64(lit(options.seed), "key"))
    toxic, non_toxic = (
        hashed.where(col("toxic") == label)
        .orderBy("draw", "key")
        .limit(options.texts_per_label)
        for label in (True, False)
    )
    size_bytes = octet_length("text") + 1
    cumulative_window = Window.partitionBy("toxic").orderBy("draw", "text")
    sample = (
        texts.where(size_bytes <= options.bytes_per_label)
        .join(broadcast(toxic.union(non_toxic)), "key")
        .groupBy("toxic", "draw")
        .agg(F.max("text").alias("text"))
        .withColumn("bytes", F.sum(size_bytes).over(cumulative_window))
        .where(col("bytes") <= options.bytes_per_label)
    )
    return sample.toArrow().sort_by([("draw", "ascending"), ("toxic", "ascending")])


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    options: TrainingOptions = DEFAULT_TRAINING_OPTIONS,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
) -> ToxicityModel:
    """Train a model on texts (whole documents or single sentences) joined to labels on ``key``.

    Labels are boolean or numeric, where non-zero means toxic. Rows with a null key, label or text
    are excluded. A duplicate key is toxic if any of its labels is, and uses its lexicographically
    greatest text. If either class is missing, the model gives every text with words the same
    score, which is below 0.5 unless most examples were toxic. Other columns are ignored.
    """
    sample = _sample_labelled_texts(
        documents.select(
            column(key).alias("key"), column(text).cast("string").alias("text")
        ),
        labels.select(
            column(key).alias("key"), column(label).cast("boolean").alias("toxic")
        ),
        options,
    )
    return fit_model(whole(sample["text"]), sample["toxic"].to_numpy(), options)


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Add a ``score`` column with the probability (0 to 1) that the whole text is labelled toxic.

    Scoring uses only the text column and needs no shuffle. All rows and columns are preserved,
    except that an existing ``score`` column is replaced. Null texts and texts without words score
    0. The score is based on the most toxic spans, so adding sentences never lowers it.
    """
    apply_default_conf(documents.sparkSession)
    return documents.withColumn(
        "score", make_text_udf(model.scorer, "double")(column(text))
    )


def drop_toxic(
    documents: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    text: str = "text",
) -> DataFrame:
    """Keep rows whose :func:`score_toxicity` score is below ``threshold``, with all columns."""
    records = documents.select(pack_record(documents), column(text).alias("text"))
    return unpack_record(
        score_toxicity(records, model).where(col("score") < threshold), {}
    )
