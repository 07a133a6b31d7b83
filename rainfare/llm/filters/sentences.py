"""Tokenize texts into sentences, normalize common obfuscations, and infer sentence labels from document labels."""

import string
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rainfare.llm.core.arrays import (
    distinct,
    factorize,
    lengths_to_offsets,
    pack,
    concat_ranges,
    find_runs,
    iter_row_slices,
    unpack_binary_column,
)
from rainfare.llm.core.words import (
    CHUNK_BYTES,
    SPACE,
    Words,
    replace_unicode_punctuation,
    sliding_uint64_windows,
    translate_texts,
)

# Separators split words. Other punctuation is stripped from within a word, as in "i.d*i-o_t".
_WORD_SEPARATORS = ',;:/|()[]{}<>"' + string.whitespace.replace("\n", "")
_SENTENCE_TERMINATORS = ".!?"
_OTHER_PUNCTUATION = "".join(
    sorted(set(string.punctuation) - set(_WORD_SEPARATORS + _SENTENCE_TERMINATORS))
)
_TRANSLATION_TABLE = bytes.maketrans(
    (_WORD_SEPARATORS + _SENTENCE_TERMINATORS + _OTHER_PUNCTUATION).encode(),
    (
        " " * len(_WORD_SEPARATORS)
        + "." * len(_SENTENCE_TERMINATORS)
        + "*" * len(_OTHER_PUNCTUATION)
    ).encode(),
)
_LINE_END, _STOP, _FILLER = b"\n.*"
# Runs of at least this many single letters are merged into one word.
_MIN_SPELLED_OUT_LETTERS = 4
_STEM_BYTES = range(4, 9)
_MIN_TOXIC_SHARE = 0.8
# An n-gram is extended only while its leading bytes, up to this many, match the prefix of a cue.
_PREFIX_BYTES = 16


@dataclass(frozen=True)
class Sentences:
    """Dictionary-encoded sentences. Sentence ``i`` has ``lengths[i]`` words, stored in ``codes`` as ``vocabulary`` indices.

    ``owners[i]`` is the index of the text it comes from. Sentences are in text order and never empty.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    lengths: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, cues: pa.Array = pa.array([], pa.binary())
    ) -> "Sentences":
        """Tokenize each sentence into its distinct words, plus any ``cues`` formed by concatenating adjacent words."""
        return cls._in_pieces(texts, lambda chunk: cls._of_piece(chunk).as_sets(cues))

    @classmethod
    def in_order(cls, texts: pa.Array) -> "Sentences":
        """Tokenize each sentence, preserving word order and duplicates."""
        return cls._in_pieces(texts, cls._of_piece)

    @classmethod
    def _in_pieces(
        cls, texts: pa.Array, tokenize: Callable[[pa.Array], "Sentences"]
    ) -> "Sentences":
        chunks = list(iter_row_slices(unpack_binary_column(texts)[1], CHUNK_BYTES))
        if len(chunks) <= 1:
            return tokenize(texts)
        parts = [tokenize(texts[chunk]) for chunk in chunks]
        merged = pa.concat_arrays(
            [part.vocabulary for part in parts]
        ).dictionary_encode()
        codes = merged.indices.to_numpy()
        vocabulary_offsets = lengths_to_offsets(
            [len(part.vocabulary) for part in parts]
        )
        return cls(
            merged.dictionary,
            np.concatenate(
                [
                    codes[offset + part.codes]
                    for offset, part in zip(vocabulary_offsets, parts)
                ]
            ),
            np.concatenate([part.lengths for part in parts]),
            np.concatenate(
                [chunk.start + part.owners for chunk, part in zip(chunks, parts)]
            ),
        )

    @classmethod
    def _of_piece(cls, texts: pa.Array) -> "Sentences":
        data, offsets = translate_texts(pc.utf8_lower(texts), _TRANSLATION_TABLE)
        replace_unicode_punctuation(data)
        terminators = np.flatnonzero(data == _STOP)
        data[terminators[data[terminators + 1] == SPACE]] = _LINE_END
        drop_mask = (data == _STOP) | (data == _FILLER)
        data = data[~drop_mask]
        offsets = offsets - np.searchsorted(np.flatnonzero(drop_mask), offsets)
        sentence_ends = np.flatnonzero(data == _LINE_END)
        data[sentence_ends] = SPACE

        words = Words.between_spaces(data, offsets)
        run_starts, run_lengths = find_runs(words.lengths == 1)
        is_spelled_out = (run_lengths >= _MIN_SPELLED_OUT_LETTERS) & (
            words.lengths[run_starts] == 1
        )
        merged_indices = concat_ranges(
            run_starts[is_spelled_out] + 1, run_lengths[is_spelled_out] - 1
        )
        word_starts = np.delete(words.starts, merged_indices)
        encoded = pack(
            data[data != SPACE],
            np.delete(lengths_to_offsets(words.lengths), merged_indices),
        ).dictionary_encode()

        sentence_ids = np.repeat(
            np.arange(len(sentence_ends)),
            np.diff(np.searchsorted(word_starts, sentence_ends), prepend=0),
        )
        run_starts, lengths = find_runs(sentence_ids)
        text_indices = (
            np.searchsorted(offsets, sentence_ends[sentence_ids[run_starts]], "right")
            - 1
        )
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), lengths, text_indices
        )

    def as_sets(self, cues: pa.Array = pa.array([], pa.binary())) -> "Sentences":
        """Deduplicate each sentence's words and add any cue matched by an n-gram as an extra word. Requires word order."""
        sentence_ids = np.repeat(np.arange(len(self.lengths)), self.lengths)
        match_ends, matched_cues = self._runs_spelling(cues)
        merged = pa.concat_arrays([self.vocabulary, matched_cues]).dictionary_encode()
        cue_keys = (
            sentence_ids[match_ends] << 32
            | merged.indices.to_numpy()[len(self.vocabulary) :]
        )
        keys = distinct(np.append(sentence_ids << 32 | self.codes, cue_keys))
        return Sentences(
            merged.dictionary,
            keys.astype(np.int32),
            find_runs(keys >> 32)[1],
            self.owners,
        )

    def _runs_spelling(self, cues: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return the last word's position and the matched cue for each n-gram (n >= 2) whose concatenation is a cue."""
        prefixes = pa.concat_arrays(
            [pc.binary_slice(cues, 0, size + 1) for size in range(_PREFIX_BYTES)]
        ).unique()
        max_cue_length = np.diff(unpack_binary_column(cues)[1]).max(initial=0)
        has_next = self.goes_on()

        def can_extend(words: pa.Array) -> np.ndarray:
            matches_prefix = is_in(pc.binary_slice(words, 0, _PREFIX_BYTES), prefixes)
            return matches_prefix & (
                pc.binary_length(words).to_numpy() < max_cue_length
            )

        ends = np.flatnonzero(can_extend(self.vocabulary)[self.codes] & has_next)
        ngrams = self.vocabulary.take(self.codes[ends])
        match_ends = [ends[:0]]
        matched_cues = [ngrams[:0]]
        while len(ends := ends + 1):
            ngrams = pc.binary_join_element_wise(
                ngrams, self.vocabulary.take(self.codes[ends]), b""
            )
            is_match = is_in(ngrams, cues)
            is_extendable = can_extend(ngrams) & has_next[ends]
            match_ends.append(ends[is_match])
            matched_cues.append(ngrams.filter(is_match))
            ends = ends[is_extendable]
            ngrams = ngrams.filter(is_extendable)
        return np.concatenate(match_ends), pa.concat_arrays(matched_cues)

    def goes_on(self) -> np.ndarray:
        """Return a mask over ``codes`` that is true where another word follows in the same sentence."""
        has_next = np.ones(len(self.codes), bool)
        has_next[lengths_to_offsets(self.lengths)[1:] - 1] = False
        return has_next

    def select(self, indices: np.ndarray) -> "Sentences":
        """Return the sentences at ``indices``, with the vocabulary pruned to the words they use."""
        codes, used_codes = factorize(
            self.codes[
                concat_ranges(
                    lengths_to_offsets(self.lengths)[indices], self.lengths[indices]
                )
            ]
        )
        return Sentences(
            self.vocabulary.take(used_codes),
            codes,
            self.lengths[indices],
            self.owners[indices],
        )

    def sums(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values`` over the words of each sentence."""
        return np.add.reduceat(
            word_values[self.codes],
            lengths_to_offsets(self.lengths)[:-1],
            dtype=np.float64,
        )

    def highest(self, values: np.ndarray, n_texts: int, default: float) -> np.ndarray:
        """Return the mean of each text's top two sentence values, or ``default`` for a text with no sentences."""
        starts, counts = find_runs(self.owners)
        sorted_values = values[np.lexsort((-values, self.owners))]
        top_means = np.full(n_texts, default)
        top_means[self.owners[starts]] = (
            sorted_values[starts] + sorted_values[starts + (counts > 1)]
        ) / 2
        return top_means

    def original(self) -> "Sentences":
        """Deduplicate sentences, keeping the first occurrence, and drop texts that consist mostly of duplicates."""
        fingerprints = self.sums(
            np.random.default_rng(1).integers(2**40, size=len(self.vocabulary))
        )
        is_first = np.zeros(len(fingerprints), bool)
        is_first[np.unique(fingerprints, return_index=True)[1]] = True
        net_new_words = np.bincount(
            self.owners, np.where(is_first, self.lengths, -self.lengths)
        )
        indices = np.flatnonzero(is_first & (net_new_words[self.owners] > 0))
        codes = self.codes[
            concat_ranges(
                lengths_to_offsets(self.lengths)[indices], self.lengths[indices]
            )
        ]
        return Sentences(
            self.vocabulary, codes, self.lengths[indices], self.owners[indices]
        )


def is_in(values: pa.Array | np.ndarray, value_set: pa.Array) -> np.ndarray:
    return pc.is_in(values, value_set).to_numpy(zero_copy_only=False)


def find_toxic_cues(texts: pa.Array, is_toxic: np.ndarray) -> pa.Array:
    """Return the words that predict the toxic label, plus predictive phrases of other words with spaces removed."""
    sentences = Sentences.in_order(texts)
    is_toxic_word = flag_toxic_words(sentences.as_sets(), is_toxic)
    phrases = _find_toxic_phrases(sentences.original(), is_toxic_word, is_toxic)
    return pa.concat_arrays(
        [sentences.vocabulary.filter(is_toxic_word), *phrases]
    ).unique()


def _find_toxic_phrases(
    sentences: Sentences, is_toxic_word: np.ndarray, is_toxic: np.ndarray
) -> list[pa.Array]:
    """Extend n-grams of unflagged words that recur in toxic texts, one word at a time, until they are significant."""
    codes = sentences.codes
    text_indices = np.repeat(sentences.owners.astype(np.int32), sentences.lengths)
    in_toxic_text = is_toxic[text_indices]
    is_unflagged = ~is_toxic_word[codes]
    has_next = sentences.goes_on()
    if in_toxic_text.all() or not in_toxic_text.any():
        return []

    ends, toxic_phrases, ngram_size = (
        np.flatnonzero(is_unflagged & has_next).astype(np.int32),
        [],
        1,
    )
    phrase_ids = codes[ends]
    while len(ends := ends + 1):
        keys, ngram_size = (
            phrase_ids.astype(np.int64) << 32 | codes[ends],
            ngram_size + 1,
        )
        toxic_keys = np.sort(keys[in_toxic_text[ends]])
        is_recurring = (
            is_in(
                keys,
                pa.array(distinct(toxic_keys[1:][toxic_keys[1:] == toxic_keys[:-1]])),
            )
            & is_unflagged[ends]
        )
        ends = ends[is_recurring]
        _, first_indices, phrase_ids = np.unique(
            keys[is_recurring], return_index=True, return_inverse=True
        )
        phrase_text_pairs = distinct(phrase_ids << 32 | text_indices[ends])
        doc_freq, toxic_doc_freq = (
            np.bincount(phrase_text_pairs >> 32, weights)
            for weights in (None, is_toxic[phrase_text_pairs & 2**32 - 1])
        )
        is_toxic_phrase = _is_significant(
            toxic_doc_freq, doc_freq, in_toxic_text.mean(), rivals=len(codes) / doc_freq
        )
        words = (
            sentences.vocabulary.take(
                codes[ends[first_indices[is_toxic_phrase]] - offset]
            )
            for offset in reversed(range(ngram_size))
        )
        toxic_phrases.append(pc.binary_join_element_wise(*words, b""))
        is_extendable = (
            ~is_toxic_phrase[phrase_ids]
            & (toxic_doc_freq[phrase_ids] > 1)
            & has_next[ends]
        )
        ends, phrase_ids = ends[is_extendable], phrase_ids[is_extendable]
    return toxic_phrases


def flag_toxic_words(sentences: Sentences, is_toxic: np.ndarray) -> np.ndarray:
    """Return a vocabulary mask of the words that predict the toxic label and thus identify the toxic sentences.

    Most sentences in a toxic document are harmless. A word is flagged if it, or the group of words sharing its prefix,
    occurs almost exclusively in toxic texts and the association is significant after correcting for multiple
    comparisons. Sentences are deduplicated first, so copies add no evidence.
    """
    sentences = sentences.original()
    word_text_pairs = distinct(
        sentences.codes.astype(np.int64) << 32
        | np.repeat(sentences.owners, sentences.lengths)
    )
    word_ids = word_text_pairs >> 32
    in_toxic_text = is_toxic[word_text_pairs & 2**32 - 1]
    is_toxic_word = np.zeros(len(sentences.vocabulary), bool)
    if in_toxic_text.all() or not in_toxic_text.any():
        return is_toxic_word

    data, offsets = unpack_binary_column(sentences.vocabulary)
    prefixes = sliding_uint64_windows(data)[offsets[:-1]]
    stem_ids = (
        factorize((prefixes & np.uint64(256**size - 1)) * (np.diff(offsets) >= size))[0]
        for size in _STEM_BYTES
    )
    doc_freq, toxic_doc_freq = (
        np.bincount(word_ids, weights, len(is_toxic_word))
        for weights in (None, in_toxic_text)
    )
    for group_ids in (np.arange(len(is_toxic_word)), *stem_ids):
        is_toxic_word |= _is_significant(
            np.bincount(group_ids, toxic_doc_freq),
            np.bincount(group_ids, doc_freq),
            in_toxic_text.mean(),
        )[group_ids]
    return (
        is_toxic_word & (toxic_doc_freq >= _MIN_TOXIC_SHARE * doc_freq) & (doc_freq > 0)
    )


def _is_significant(
    hits: np.ndarray,
    trials: np.ndarray,
    base_rate: float,
    rivals: np.ndarray | None = None,
) -> np.ndarray:
    """Test whether each hit rate is high and significant under a Chernoff bound, correcting for multiple comparisons.

    ``rivals`` is the number of comparisons. It defaults to the number of cues with at least as many trials.
    """
    hit_rates = np.clip(hits / np.maximum(trials, 1), 1e-9, 1 - 1e-9)
    log_likelihood_ratio = trials * (
        hit_rates * np.log(hit_rates / base_rate)
        + (1 - hit_rates) * np.log((1 - hit_rates) / (1 - base_rate))
    )
    if rivals is None:
        rivals = len(trials) - np.searchsorted(np.sort(trials), trials)
    return (hit_rates >= max(_MIN_TOXIC_SHARE, (3 + base_rate) / 4)) & (
        log_likelihood_ratio >= np.log(rivals)
    )
