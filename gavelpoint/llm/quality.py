"""An interpretable document quality classifier built from small additive lookup tables."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gavelpoint.llm.additive_model import AdditiveModel, fit_additive_model
from gavelpoint.llm.frames import labelled_sample, with_struct_fields
from gavelpoint.llm.text_signals import SIGNALS, compute_signals
from gavelpoint.llm.texts import map_texts


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_rows: int = 30_000,
) -> AdditiveModel:
    """Fit on at most ``max_rows`` documents whose ``doc_id`` is labelled 0 or 1 in ``labels``.

    Executors compute the signals, so no text is collected to the driver. Null labels are ignored.
    A model trained on one class always predicts it, and one trained on no rows scores 0.5.
    """

    def serialize_signals(texts: list[bytes]) -> pa.Array:
        return pa.array([row.tobytes() for row in compute_signals(texts)])

    sample = labelled_sample(docs, labels, label_col, max_rows)
    sample = sample.withColumn(
        "signals", map_texts(serialize_signals, "binary", "text")
    ).drop("text")
    table = sample.toArrow().sort_by("doc_id")
    features = np.frombuffer(b"".join(table["signals"].to_pylist())).reshape(
        -1, len(SIGNALS)
    )
    return fit_additive_model(
        features, table["label"].to_numpy(), table["weight"].to_numpy()
    )


def with_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add ``quality_score`` (0 to 1) and ``weakest_signal`` without a shuffle.

    The weakest signal is the signal or signal pair that lowers the score most; ties go to the
    first. Scores depend only on the text, so duplicate rows get the same score. Null or empty text
    is scored with all signals set to 0.
    """
    term_names = np.array(
        [" x ".join(SIGNALS[i] for i in term.features) for term in model.terms]
    )

    def score_batch(texts: list[bytes]) -> pa.Array:
        contributions = model.contributions(compute_signals(texts))
        columns = [
            model.probabilities(contributions),
            term_names[contributions.argmin(axis=1)],
        ]
        return pa.StructArray.from_arrays(columns, ["quality_score", "weakest_signal"])

    schema = "quality_score double, weakest_signal string"
    return with_struct_fields(docs, map_texts(score_batch, schema, "text"))
