"""Normalize texts into templates by replacing numbers, units and names with typed slots.

A capital may mark a name or just the start of a sentence, so each text has two template *views*:
one treats every capitalised word as a name, and the other none. Adjacent slots of the same type are
merged, as in "Mary Ann" or "twenty one". A third, literal view has no slots and merges nothing. It
is the fallback for items whose template retains too little, such as a long arithmetic expression.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from onefold.functions.shipping import register_pickle_by_value
from onefold.llm.arrays import Batches, RaggedArray, concat_ranges, mix64, slice_batches
from onefold.llm.words import hash_strings, hash_windows, split_words

register_pickle_by_value(__name__)

WORD, NUMBER, UNIT, NAME = range(4)
LITERAL_VIEW = 2

# English number words.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen half
""".split()
# Units of length, mass, volume, time, money and others. Plurals formed with "s" also match.
UNIT_WORDS = """
    mm cm km millimeter centimeter meter kilometer millimetre centimetre metre kilometre
    inch inches foot feet ft yard mile
    mg kg milligram gram kilogram ton tonne ounce oz pound lb
    ml milliliter liter millilitre litre cup pint quart gallon
    second minute min hour hr day week month year
    cent dollar euro yen rupee usd eur
    percent degree mph kph watt volt joule calorie
""".split()

WINDOW_SCHEMA = """id long, view int, n_tokens long, n_words long, place long, key long,
                   types array<byte>, fillers array<long>"""


@dataclass(frozen=True)
class Templates:
    """A batch of tokenized texts: each token's content hash (``fillers``) and type."""

    fillers: RaggedArray
    types: np.ndarray

    @property
    def word_counts(self) -> np.ndarray:
        """The number of word tokens in each text, excluding slots."""
        return self.fillers.sizes - self.fillers.where(self.types != WORD).sizes

    def window_keys(self, width: int) -> np.ndarray:
        """Hash the window starting at each token, using its words and slot types."""
        return hash_windows(
            np.where(self.types == WORD, self.fillers.values, self.types), width
        )

    def windows(
        self, ids: pa.Array, view: int, starts: np.ndarray, keys: np.ndarray, width: int
    ) -> pa.RecordBatch:
        """Build a row for each window in ``starts`` that does not cross a text boundary."""
        bounds = self.fillers.bounds
        text_indices = np.searchsorted(bounds, starts, side="right") - 1
        in_bounds = starts + width <= bounds[text_indices + 1]
        starts = starts[in_bounds]
        text_indices = text_indices[in_bounds]
        widths = np.full(len(starts), width)
        token_indices = concat_ranges(starts, widths)
        return pa.record_batch(
            {
                "id": ids.take(text_indices),
                "view": np.full(len(starts), view, np.int32),
                "n_tokens": self.fillers.sizes[text_indices],
                "n_words": self.word_counts[text_indices],
                "place": starts - bounds[text_indices],
                "key": keys[starts],
                "types": RaggedArray.from_sizes(
                    self.types[token_indices], widths
                ).lists(),
                "fillers": RaggedArray.from_sizes(
                    self.fillers.values[token_indices], widths
                ).lists(),
            }
        )


def extract_templates(texts: pa.Array) -> Iterator[Templates]:
    """Yield three views of the texts: without name slots, with name slots, and literal."""
    words, bounds = split_words(texts)
    lowercase_words = pc.utf8_lower(words)
    hashes = RaggedArray(hash_strings(lowercase_words), bounds)
    slot_vocab = pa.array(
        NUMBER_WORDS + UNIT_WORDS + [f"{unit}s" for unit in UNIT_WORDS]
    )
    vocab_indices = (
        pc.index_in(hashes.values, pa.array(hash_strings(slot_vocab)))
        .fill_null(-1)
        .to_numpy()
    )
    word_bytes = RaggedArray.unpack(words)
    starts_with_digit = word_bytes.values[word_bytes.bounds[:-1]] <= ord("9")

    types = np.zeros(len(words), np.int8)
    types[starts_with_digit | (vocab_indices >= 0)] = NUMBER
    types[vocab_indices >= len(NUMBER_WORDS)] = UNIT
    yield _merge_slots(hashes, types)
    name_candidates = np.flatnonzero(
        pc.not_equal(words, lowercase_words).to_numpy(False) & (types == WORD)
    )
    types[
        name_candidates[pc.utf8_is_title(words.take(name_candidates)).to_numpy(False)]
    ] = NAME
    yield _merge_slots(hashes, types)
    yield Templates(hashes, np.full_like(types, WORD))


def item_windows(batches: Batches, width: int, min_width: int) -> Batches:
    """Yield all windows of ``width`` tokens for each item.

    A shorter item with at least ``min_width`` tokens yields a single window. The literal view is
    used only for items whose template is shorter than ``min_width`` or has no words.
    """
    for items in slice_batches(batches):
        views = list(extract_templates(items["text"]))
        needs_literal = (views[0].fillers.sizes < min_width) | (
            views[0].word_counts == 0
        )
        for view, templates in enumerate(views):
            sizes = templates.fillers.sizes
            uses_view = needs_literal | (view != LITERAL_VIEW)
            effective_widths = np.where(uses_view, np.minimum(sizes, width), 0).repeat(
                sizes
            )
            for window_width in range(min_width, width + 1):
                starts = np.flatnonzero(effective_widths == window_width)
                keys = templates.window_keys(window_width)
                yield templates.windows(items["id"], view, starts, keys, window_width)


def probed_windows(
    batches: Batches, widths: Sequence[Sequence[int]], sieve: np.ndarray
) -> Batches:
    """Yield each text's windows that pass ``sieve``, a blocked Bloom filter with two bits per key.

    ``widths`` lists the window widths to try for each view.
    """
    for texts in slice_batches(batches):
        for view, templates in enumerate(extract_templates(texts["text"])):
            for width in widths[view]:
                keys = templates.window_keys(width)
                block = sieve[keys >> 12 & len(sieve) - 1]
                might_match = block >> (keys & 63) & block >> (keys >> 6 & 63) & 1
                yield templates.windows(
                    texts["id"], view, np.flatnonzero(might_match), keys, width
                )


def _merge_slots(hashes: RaggedArray, types: np.ndarray) -> Templates:
    is_token_start = np.ones(len(types) + 1, bool)
    is_token_start[1:-1] = (types[1:] == WORD) | (types[1:] != types[:-1])
    is_token_start[hashes.bounds] = True
    token_hashes = hashes.where(is_token_start[:-1])
    merged_indices = np.flatnonzero(~is_token_start)
    np.add.at(
        token_hashes.values,
        merged_indices - np.arange(len(merged_indices)) - 1,
        hashes.values[merged_indices],
    )
    return Templates(token_hashes, types[is_token_start[:-1]])
