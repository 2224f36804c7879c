"""Text features for the quality model: ratios for its labelling functions, and hashed features."""

from __future__ import annotations

import string
import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Sequence

import numpy as np

from caseloom.llm.words import TokenizedTexts, iter_word_segments, combine_hashes

SPACE, LOWER, UPPER, DIGIT, STOP, PAUSE, SYMBOL, INVISIBLE, _NOT_ASCII = range(9)

# Sentence-ending and mid-sentence punctuation in common scripts.
_TERMINAL_PUNCTUATION = ".!?…。！？।॥؟۔։።"
_NON_TERMINAL_PUNCTUATION = ",;:'\"()-¡¿·،؛、，；："
# Character class by Unicode general category. Caseless letters and their marks count as lowercase.
_CLASS_BY_UNICODE_CATEGORY = {
    **dict.fromkeys(("Ll", "Lm", "Lo", "Mc", "Mn"), LOWER),
    **dict.fromkeys(("Lt", "Lu"), UPPER),
    **dict.fromkeys(("Pd", "Pe", "Pf", "Pi", "Ps"), PAUSE),
    **dict.fromkeys(("Cf", "Zl", "Zp", "Zs"), INVISIBLE),
    "Nd": DIGIT,
}
_VARIATION_SELECTORS = range(0xFE00, 0xFE10)
_WHITESPACE_TRANSLATION_TABLE = bytes.maketrans(
    string.whitespace.encode(), b" " * len(string.whitespace)
)
_UTF8_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_HASH_BITS = 44


def classify_character(character: str) -> int:
    """Return a character's class. Only ASCII whitespace separates words."""
    for char_class, members in (
        (SPACE, string.whitespace),
        (STOP, _TERMINAL_PUNCTUATION),
        (PAUSE, _NON_TERMINAL_PUNCTUATION),
    ):
        if character in members:
            return char_class
    if character in string.punctuation or ord(character) in _VARIATION_SELECTORS:
        return SYMBOL
    return _CLASS_BY_UNICODE_CATEGORY.get(unicodedata.category(character), SYMBOL)


_CLASS_TRANSLATION_TABLE = bytes(
    [*(classify_character(chr(byte)) for byte in range(0x80)), *[_NOT_ASCII] * 0x80]
)


class TextProfiles:
    """Computes quality signals and features for a batch of texts.

    A long text is processed segment by segment, retaining two hashes per word.
    """

    def __init__(self, texts: Sequence[bytes]) -> None:
        self._texts, self.n_texts = texts, len(texts)
        self._all_at_once = (
            [TokenizedTexts(texts, _WHITESPACE_TRANSLATION_TABLE)]
            if len(texts) > 1
            else None
        )
        self.n_words = sum(
            words.counts - words.n_repeated for words in self._stretches()
        )

    def signals(self) -> dict[str, np.ndarray]:
        """Return per-text ratios in [0, 1], computed over visible characters or words."""
        counts = defaultdict(int)
        word_keys = bytearray()
        trigram_keys = bytearray()
        for segment in map(_TextSegment, self._stretches()):
            for name, segment_counts in segment.counts().items():
                counts[name] += segment_counts
            word_keys.extend(segment.keys(segment.hashes))
            trigram_keys.extend(segment.keys(segment.trigrams))
        n_letters = counts[LOWER] + counts[UPPER]
        n_visible = np.maximum(
            sum(counts[char_class] for char_class in range(LOWER, INVISIBLE)), 1
        )
        counts["distinct_words"], counts["commonest_word"] = self._variety(word_keys)
        counts["distinct_trigrams"], _ = self._variety(trigram_keys)
        word_counts = {name: n for name, n in counts.items() if isinstance(name, str)}
        return {
            "symbols": counts[SYMBOL] / n_visible,
            "letters": n_letters / n_visible,
            "capitals": counts[UPPER] / np.maximum(n_letters, 1),
            **{
                name: n / np.maximum(self.n_words, 1) for name, n in word_counts.items()
            },
        }

    def features(self, n_buckets: int) -> np.ndarray:
        """Return each text's square-root frequencies of hashed words, shapes and shape bigrams."""
        counts = np.zeros(self.n_texts * n_buckets)
        for segment in map(_TextSegment, self._stretches()):
            for hashes in (segment.hashes, *segment.shapes()):
                buckets = (hashes % np.uint64(n_buckets)).view(np.int64)
                flat_indices = (segment.owners * n_buckets + buckets)[segment.new]
                counts += np.bincount(flat_indices, minlength=len(counts))
        frequencies = (
            counts.reshape(-1, n_buckets) / np.maximum(3 * self.n_words, 1)[:, None]
        )
        return np.sqrt(frequencies, dtype=np.float32)

    def _stretches(self) -> Iterable[TokenizedTexts]:
        return self._all_at_once or iter_word_segments(
            self._texts, _WHITESPACE_TRANSLATION_TABLE, overlap=3
        )

    def _variety(self, buffer: bytearray) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct key count and the count of its most frequent key."""
        keys = np.frombuffer(buffer, np.uint64)
        keys.sort()
        is_boundary = np.ones(len(keys) + 1, bool)
        is_boundary[1:-1] = keys[1:] != keys[:-1]
        run_boundaries = np.flatnonzero(is_boundary)
        text_offsets = run_boundaries.searchsorted(
            np.append(0, np.cumsum(self.n_words))
        )
        max_counts = np.zeros(self.n_texts, np.int64)
        has_words = self.n_words > 0
        max_counts[has_words] = np.maximum.reduceat(
            np.diff(run_boundaries), text_offsets[:-1][has_words]
        )
        return np.diff(text_offsets), max_counts


class _TextSegment:
    """A segment's words, with the classes of each word's first and last two characters.

    Only words in ``new`` are counted, which excludes the overlap with the previous segment.
    """

    def __init__(self, words: TokenizedTexts) -> None:
        self.words = words
        self.new = slice(words.n_repeated, None)
        self.owners = np.repeat(np.arange(len(words.counts)), words.counts)
        self.classes = _classify_utf8(words.data)
        in_word = self.classes != SPACE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.starts = boundaries[::2]
        self.lengths = boundaries[1::2] - boundaries[::2]
        self.first = self.classes[self.starts]
        self.last, self.next_to_last = (
            self.classes[boundaries[1::2] - offset] for offset in (1, 2)
        )
        self.hashes = words.hashes()
        self.before = self._previous(self.hashes)

    @property
    def trigrams(self) -> np.ndarray:
        return combine_hashes(self.hashes, self.before, self._previous(self.before))

    def counts(self) -> dict[int | str, np.ndarray]:
        """Count each text's characters by class and its words by category."""
        n_texts = len(self.words.counts)
        first_word_indices = self.words.firsts[:-1] + self.words.n_repeated
        # Start each text's sum at the preceding space, so an empty text covers only that space.
        space_offsets = (
            np.append(self.starts, len(self.classes))[first_word_indices] - 1
        )
        char_counts = {
            char_class: np.add.reduceat(
                self.classes == char_class, space_offsets, dtype=np.int32
            )
            for char_class in range(LOWER, INVISIBLE)
        }
        starts_with_letter = (self.first == LOWER) | (self.first == UPPER)
        ends_with_lower = self.last == LOWER
        is_punctuated = (self.next_to_last == LOWER) & (
            (self.last == STOP) | (self.last == PAUSE)
        )
        word_masks = {
            "plain_words": starts_with_letter & (ends_with_lower | is_punctuated),
            "short_words": starts_with_letter & ends_with_lower & (self.lengths <= 4),
            "sentence_ends": is_punctuated & (self.last == STOP),
            "stutters": self.hashes == self.before,
        }
        return char_counts | {
            name: np.bincount(self.owners[self.new][mask[self.new]], minlength=n_texts)
            for name, mask in word_masks.items()
        }

    def keys(self, hashes: np.ndarray) -> bytes:
        """Pack text indices and hashes into 64-bit keys that sort by text first."""
        keys = self.owners.view(np.uint64) << _HASH_BITS | hashes >> (64 - _HASH_BITS)
        return keys[self.new].tobytes()

    def shapes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return unigram and bigram hashes of word shapes.

        A shape combines a word's character classes with whether it repeats either of the previous
        two words.
        """
        is_repeat = (self.hashes == self.before) | (
            self.hashes == self._previous(self.before)
        )
        shapes = combine_hashes(self.first, self.next_to_last, self.last, is_repeat)
        return shapes, combine_hashes(shapes, self._previous(shapes))

    def _previous(self, values: np.ndarray) -> np.ndarray:
        """Lag ``values`` by one word, using zero for the first word of each text."""
        shifted = np.roll(values, 1)
        shifted[self.words.firsts[:-1][self.words.counts > 0]] = 0
        return shifted


def _classify_utf8(data: bytes) -> np.ndarray:
    """Return the class of each character in UTF-8 encoded text."""
    classes = np.frombuffer(
        data.translate(_CLASS_TRANSLATION_TABLE, _UTF8_CONTINUATION_BYTES), np.uint8
    ).copy()
    non_ascii = data.translate(None, bytes(range(0x80))).decode().encode("utf-32-le")
    code_points = np.frombuffer(non_ascii, "<u4")
    class_lookup = np.zeros(int(code_points.max(initial=0)) + 1, np.uint8)
    class_lookup[code_points] = True
    unique_code_points = np.flatnonzero(class_lookup)
    class_lookup[unique_code_points] = [
        classify_character(chr(code_point)) for code_point in unique_code_points
    ]
    classes[classes == _NOT_ASCII] = class_lookup[code_points]
    return classes
