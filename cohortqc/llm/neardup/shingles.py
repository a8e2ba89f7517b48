"""Represent a text's word shingles as a MinHash sketch, as hashes or as exact integer ids."""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import make_valid_utf8

from cohortqc.llm.hashing import minhash
from cohortqc.llm.neardup.similarity import SimilarityConfig
from cohortqc.llm.words import apply_text_udf, iter_text_slices, tokenize_on_whitespace
from cohortqc.operators.tasks import repartition_and_group

# Sentinel owner for a shingle found in several components. Real component ids are never negative.
MULTIPLE_COMPONENTS = -1


def sketch(similarity: SimilarityConfig) -> Column:
    """Compute ``n_shingles``, a 128-bit ``set_digest`` and a MinHash ``signature`` of ``text``."""
    return_type = "struct<n_shingles: bigint, set_digest: binary, signature: binary>"
    return apply_text_udf(
        partial(_compute_sketches, similarity=similarity), return_type
    )


def count_shared_shingles(texts: DataFrame, width: int, n_partitions: int) -> DataFrame:
    """Count each ``node``'s shingles that also occur in another ``component``, as ``n_open``.

    Each ``bundle`` of texts, which must fit in one task, emits its distinct shingles and gets back
    the shared ones. Counting happens within the bundle, which avoids shuffling a record per text
    and shingle: a shingle common to all texts costs one entry per bundle.
    """
    grouped_index = repartition_and_group(
        build_shingle_index(texts, width, n_partitions), ["share"]
    )
    shared_shingles = grouped_index.applyInArrow(
        _filter_shared_shingles, "bundle bigint, shingles array<bigint>"
    )
    cogrouped = _group_by_bundle(texts).cogroup(
        repartition_and_group(shared_shingles, ["bundle"])
    )
    return cogrouped.applyInArrow(
        lambda bundle, shared: _count_shared_in_bundle(bundle, shared, width),
        "node bigint, n_open bigint",
    )


def build_shingle_index(texts: DataFrame, width: int, n_partitions: int) -> DataFrame:
    """List the distinct ``shingles`` per ``bundle`` and hash partition (``share``).

    ``holders`` gives each shingle's owner: the only ``component`` in the bundle that contains it,
    or ``MULTIPLE_COMPONENTS``.
    """
    schema = (
        "bundle bigint, share bigint, shingles array<bigint>, holders array<bigint>"
    )
    return _group_by_bundle(texts).applyInArrow(
        lambda bundle: _index_bundle_shingles(bundle, width, n_partitions), schema
    )


def encode_shingle_sets(texts: pa.Array, width: int) -> tuple[list[np.ndarray], int]:
    """Return each text's shingle set as collision-free integer ids, and the vocabulary size."""
    words = tokenize_on_whitespace(texts).padded(width)
    starts = words.shingle_starts(width)
    shingle_word_ids = np.stack(
        [words.ids[starts + offset] for offset in range(width)], axis=1
    )
    packed = pa.Array.from_buffers(
        pa.binary(width * shingle_word_ids.itemsize),
        len(shingle_word_ids),
        [None, pa.py_buffer(shingle_word_ids)],
    )
    encoded = packed.dictionary_encode()
    ids_per_text = np.split(encoded.indices.to_numpy(), words.offsets(starts)[1:-1])
    return [np.unique(ids).astype(np.intp) for ids in ids_per_text], len(
        encoded.dictionary
    )


def _hash_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes, concatenated, and per-text offsets."""
    words = tokenize_on_whitespace(texts).padded(width)
    starts, hashes = words.shingles(width)
    is_first = np.ones(len(hashes), bool)
    for start, end in pairwise(words.offsets(starts).tolist()):
        text_hashes = hashes[start:end]
        text_hashes.sort()
        is_first[start + 1 : end] = text_hashes[1:] != text_hashes[:-1]
    return hashes[is_first], words.offsets(starts[is_first])


def _group_by_bundle(texts: DataFrame) -> GroupedData:
    sanitized_texts = texts.select(
        "bundle", "node", "component", make_valid_utf8("text").alias("text")
    )
    return repartition_and_group(sanitized_texts, ["bundle"])


def _hash_bundle_shingles(
    bundle: pa.Table, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes, concatenated, and the row index of each hash."""
    texts = bundle["text"].fill_null("").combine_chunks()
    hashes, offsets = zip(
        *(
            _hash_shingle_sets(texts[text_slice], width)
            for text_slice in iter_text_slices(texts)
        )
    )
    set_sizes = np.concatenate([np.diff(slice_offsets) for slice_offsets in offsets])
    return np.concatenate(hashes).view(np.int64), np.repeat(
        np.arange(len(texts)), set_sizes
    )


def _resolve_shingle_owners(
    hashes: np.ndarray, components: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hashes, each with its only component or ``MULTIPLE_COMPONENTS``."""
    shingles, first_indices, inverse = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    owners = components[first_indices]
    owners[inverse[components != owners[inverse]]] = MULTIPLE_COMPONENTS
    return shingles, owners


def _index_bundle_shingles(bundle: pa.Table, width: int, n_partitions: int) -> pa.Table:
    hashes, row_indices = _hash_bundle_shingles(bundle, width)
    shingles, owners = _resolve_shingle_owners(
        hashes, bundle["component"].to_numpy()[row_indices]
    )
    order = np.argsort(shingles % n_partitions)
    partition_ids, starts = np.unique(shingles[order] % n_partitions, return_index=True)
    offsets = np.append(starts, len(order))
    return pa.table(
        {
            "bundle": pa.repeat(bundle["bundle"][0], len(partition_ids)),
            "share": partition_ids,
            "shingles": pa.ListArray.from_arrays(offsets, shingles[order]),
            "holders": pa.ListArray.from_arrays(offsets, owners[order]),
        }
    )


def _filter_shared_shingles(share: pa.Table) -> pa.Table:
    """Keep each bundle's shingles that occur in multiple components, within one hash partition."""
    hashes, components = (
        pc.list_flatten(share[name]) for name in ("shingles", "holders")
    )
    shingles, owners = _resolve_shingle_owners(hashes.to_numpy(), components.to_numpy())
    shared_indices = np.flatnonzero(
        np.isin(hashes.to_numpy(), shingles[owners == MULTIPLE_COMPONENTS])
    )
    lengths = pc.list_value_length(share["shingles"]).to_numpy()
    offsets = np.searchsorted(
        shared_indices, np.cumulative_sum(lengths, include_initial=True)
    )
    shared_shingles = pa.ListArray.from_arrays(
        offsets, hashes.to_numpy()[shared_indices]
    )
    return pa.table({"bundle": share["bundle"], "shingles": shared_shingles})


def _count_shared_in_bundle(
    bundle: pa.Table, shared_shingles: pa.Table, width: int
) -> pa.Table:
    hashes, row_indices = _hash_bundle_shingles(bundle, width)
    is_shared = np.isin(hashes, pc.list_flatten(shared_shingles["shingles"]).to_numpy())
    n_shared = np.bincount(row_indices[is_shared], minlength=len(bundle))
    return pa.table({"node": bundle["node"], "n_open": n_shared})


def _compute_sketches(texts: pa.Array, similarity: SimilarityConfig) -> pa.Array:
    hashes, offsets = _hash_shingle_sets(texts, similarity.shingle_words)
    digests = [
        xxhash.xxh3_128_digest(text_hashes)
        for text_hashes in np.split(hashes, offsets[1:-1])
    ]
    signatures = [
        row.tobytes() for row in minhash(hashes, offsets, similarity.signature_length)
    ]
    return pa.StructArray.from_arrays(
        [
            np.diff(offsets),
            pa.array(digests, pa.binary()),
            pa.array(signatures, pa.binary()),
        ],
        ["n_shingles", "set_digest", "signature"],
    )
