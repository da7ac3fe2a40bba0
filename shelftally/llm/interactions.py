"""Find the terms whose latent factors would reduce a model's loss, without enumerating term pairs.

The loss gradient for a pair's product is the sum of the errors of the texts that contain both terms. Each text is
hashed into a count sketch, and the error-weighted sum of a term's sketches gives that gradient for all its pairs at
once. This is the gradient the term's factors would have in a factorization machine of very high rank. Runtime is
linear in the number of terms.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, pmod, signum, size, xxhash64

from shelftally.llm.columns import deterministic_uniform
from shelftally.llm.joins import Materializer
from shelftally.llm.learning import SparseRows
from shelftally.llm.tasks import sizes_to_offsets, map_groups

# A term interacts if any of its gradients is this many standard errors from 0. False positives only cost a little time.
_MIN_SCORE = 4.0

_SKETCH_CELLS = 1024
_ENTRIES_PER_SHARD = 8_000_000
_SMALL_ERROR_THRESHOLD = 0.1


def find_interacting_terms(examples: DataFrame, materialize: Materializer) -> DataFrame:
    """Return each ``term`` that interacts with another, given each example's distinct ``terms`` and model ``error``.

    Examples the model already predicts well carry little signal, so they are downsampled and their errors scaled up.
    """
    abs_error = F.abs("error")
    sampled_df = examples.filter(
        deterministic_uniform("errors", "terms") * _SMALL_ERROR_THRESHOLD < abs_error
    )
    sampled_df = materialize(
        sampled_df.withColumn(
            "error", signum("error") * greatest(abs_error, lit(_SMALL_ERROR_THRESHOLD))
        )
    )
    num_entries = (
        sampled_df.agg(F.sum(size("terms") + _SKETCH_CELLS // 4)).first()[0] or 0
    )
    hashed_df = sampled_df.withColumn("place", xxhash64("terms", col("error") > 0))
    sharded_df = hashed_df.withColumn(
        "shard", pmod("place", lit(num_entries // _ENTRIES_PER_SHARD + 1))
    )

    def process_shard(shard: pa.Table) -> list[np.ndarray]:
        shard = shard.sort_by("place")
        return [
            _select_interacting_terms(
                SparseRows.of_sets(shard["terms"].combine_chunks()),
                shard["error"].to_numpy(),
            )
        ]

    return map_groups(sharded_df, "shard", process_shard, "term int")


def _select_interacting_terms(texts: SparseRows, errors: np.ndarray) -> np.ndarray:
    postings = np.sort(texts.features.astype(np.int64) << 32 | texts.rows)
    terms, text_indices = (postings >> 32).astype(np.int32), postings.astype(np.int32)
    unique_terms, counts = np.unique(terms, return_counts=True)
    # A sum of fewer than _MIN_SCORE**2 values cannot be _MIN_SCORE standard errors from 0.
    has_min_support = counts >= _MIN_SCORE**2
    terms, text_indices = (
        values[np.repeat(has_min_support, counts)] for values in (terms, text_indices)
    )

    sketches = np.zeros((len(errors), _SKETCH_CELLS), np.float32)
    signs = np.where(terms & _SKETCH_CELLS, np.float32(1), np.float32(-1))
    np.add.at(
        sketches.ravel(), text_indices * _SKETCH_CELLS + terms % _SKETCH_CELLS, signs
    )
    # Downweight long texts, whose sketch cells are noisier.
    sketches /= (np.bincount(text_indices, minlength=len(errors)) + _SKETCH_CELLS / 4)[
        :, None
    ]
    # Small errors of the same sign are not significant: the model expects a rare large error to offset them.
    errors = errors.astype(np.float32)
    variances = np.maximum(errors**2, np.abs(errors) - errors**2)

    def is_significant(posting_list: np.ndarray) -> bool:
        term_sketches = sketches[posting_list]
        gradients = errors[posting_list] @ term_sketches
        return (
            gradients**2
            > _MIN_SCORE**2
            * (variances[posting_list] @ np.square(term_sketches, out=term_sketches))
        ).any()

    posting_lists = np.split(
        text_indices, sizes_to_offsets(counts[has_min_support])[1:]
    )[:-1]
    return unique_terms[has_min_support][
        np.array(list(map(is_significant, posting_lists)), bool)
    ]
