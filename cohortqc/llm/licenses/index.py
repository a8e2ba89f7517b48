"""A MinHash LSH index of license templates, queried with sliding windows over a text.

MinHash estimates Jaccard similarity, but matches are defined by containment. Using windows about as
long as the template keeps the two comparable. Templates are bucketed by length into *scales*, each
with its own window size and enough bands for the lowest similarity a matching window can have.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cohortqc.functions.indexing import ranges
from cohortqc.llm.hashing import band_hashes, combine_hashes, minhash
from cohortqc.llm.licenses.templates import LicenseTemplate
from cohortqc.llm.words import Words, tokenize_normalized

SHINGLE_WORDS = 3
BAND_SIZE = 2
MAX_TEMPLATE_WORDS = 2_000_000


@dataclass(frozen=True)
class MatchConfig:
    """A window matches if it contains at least ``percent`` of a template's shingles.

    Insertions may lengthen the matched text to ``stretch`` times the template length. LSH retrieves
    the template for such a window with a probability of at least ``collision_probability``.
    """

    percent: int = 80
    stretch: float = 1.25
    collision_probability: float = 0.9999

    def shingles_needed(self, n_shingles: int) -> int:
        return math.ceil(n_shingles * self.percent / 100)

    def bands_needed(self, n_shingles: int, window_size: int) -> int:
        n_shared = self.shingles_needed(n_shingles)
        min_jaccard = n_shared / (window_size + n_shingles - n_shared)
        return math.ceil(
            math.log(1 - self.collision_probability, 1 - min_jaccard**BAND_SIZE)
        )


class WindowScale:
    """LSH index of templates whose matches span at most ``span`` shingles and so fit in one window."""

    def __init__(
        self, span: int, shingle_sets: dict[int, np.ndarray], config: MatchConfig
    ):
        self.stride = max(span // 2, 1)
        self.window = span + self.stride
        sizes = [len(codes) for codes in shingle_sets.values()]
        self.least_shared = config.shingles_needed(min(sizes))
        self.n_bands = max(config.bands_needed(size, self.window) for size in sizes)
        bands = self._bands(
            np.concatenate(list(shingle_sets.values())), np.array(sizes)
        ).ravel()
        order = np.argsort(bands)
        self._keys, self._templates = (
            bands[order],
            np.repeat(list(shingle_sets), self.n_bands)[order],
        )

    def collisions(self, codes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return the distinct (window, template) pairs that collide in at least one band."""
        bands = self._bands(codes, sizes).ravel()
        bucket_starts = np.searchsorted(self._keys, bands)
        counts = np.searchsorted(self._keys, bands, side="right") - bucket_starts
        window_ids = np.repeat(np.arange(len(bands)) // self.n_bands, counts)
        return np.unique(
            np.stack([window_ids, self._templates[ranges(bucket_starts, counts)]], 1),
            axis=0,
        )

    def _bands(self, codes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        offsets = np.cumulative_sum(sizes, include_initial=True)
        signatures = minhash(combine_hashes(codes), offsets, self.n_bands * BAND_SIZE)
        return band_hashes(signatures, BAND_SIZE)


class TemplateIndex:
    """Index of all templates. It is sent to every task, so it is capped at ``MAX_TEMPLATE_WORDS``."""

    def __init__(self, templates: Sequence[LicenseTemplate], config: MatchConfig):
        words = tokenize_normalized(
            pa.array([template.text for template in templates], pa.string())
        )
        if (
            len(words.ids) > MAX_TEMPLATE_WORDS
            or (np.diff(words.offsets()) < SHINGLE_WORDS).any()
        ):
            raise ValueError(
                f"Templates need {SHINGLE_WORDS} words each and at most {MAX_TEMPLATE_WORDS} in all"
            )
        self._vocabulary = words.vocabulary
        starts, codes = self.shingles(words)
        codes_by_template = np.split(codes, words.offsets(starts)[1:])[:-1]
        self.sets = [np.unique(template_codes) for template_codes in codes_by_template]
        self._known = np.unique(codes)
        sets_by_span = defaultdict(dict)
        for template_id, template_codes in enumerate(codes_by_template):
            span = 2 ** math.ceil(math.log2(len(template_codes) * config.stretch))
            sets_by_span[span][template_id] = self.sets[template_id]
        self.scales = [
            WindowScale(span, shingle_sets, config)
            for span, shingle_sets in sets_by_span.items()
        ]

    def shingles(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and integer code of every shingle.

        A code bit-packs the words' ids in the template vocabulary, so equal codes mean equal words.
        A shingle with an out-of-vocabulary word cannot match and gets a negative code.
        """
        word_ids = pc.index_in(
            words.vocabulary, self._vocabulary.cast(words.vocabulary.type)
        )
        word_ids = word_ids.fill_null(-1).to_numpy().astype(np.int64)[words.ids]
        starts = words.shingle_starts(SHINGLE_WORDS)
        codes = np.zeros(len(starts), np.int64)
        for i in range(SHINGLE_WORDS):
            codes |= word_ids[starts + i] << (21 * i)
        return starts, codes

    def candidates(
        self, codes: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (window start, window end, template id) for each LSH hit, with bounds in shingles.

        Windows with too few template shingles cannot match, so their signatures are not computed.
        """
        is_known = codes >= 0
        is_known[is_known] = np.isin(codes[is_known], self._known)
        n_known = np.cumulative_sum(is_known, include_initial=True)
        n_shingles = np.diff(offsets)
        for scale in self.scales:
            may_match = np.diff(n_known[offsets]) >= scale.least_shared
            n_windows = np.where(may_match, -(-n_shingles // scale.stride), 0)
            window_indices = ranges(np.zeros_like(n_windows), n_windows)
            starts = np.repeat(offsets[:-1], n_windows) + window_indices * scale.stride
            ends = np.minimum(starts + scale.window, np.repeat(offsets[1:], n_windows))
            is_eligible = n_known[ends] - n_known[starts] >= scale.least_shared
            yield from _retrieve_candidates(
                scale, codes, starts[is_eligible], ends[is_eligible]
            )


def _retrieve_candidates(
    scale: WindowScale, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> Iterator[tuple[int, int, int]]:
    batch_size = max(2**20 // scale.n_bands, 1)
    for batch_start in range(0, len(starts), batch_size):
        batch = slice(batch_start, batch_start + batch_size)
        sizes = ends[batch] - starts[batch]
        window_codes = codes[ranges(starts[batch], sizes)]
        for window_id, template_id in scale.collisions(window_codes, sizes).tolist():
            yield starts[batch_start + window_id], ends[
                batch_start + window_id
            ], template_id
