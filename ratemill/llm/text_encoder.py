"""Encode text to token ids with the tokenizers library, caching results per distinct word where possible."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from ratemill.llm.arrays import list_lengths, to_list_array, lengths_to_offsets
from ratemill.llm.tasks import WordCache
from ratemill.llm.words import TokenizedTexts

_PUNCTUATION = ".,;:!?"
_LETTERS = "".join(letter for letter in map(chr, range(256)) if letter.isalpha())
_PLAIN_WORD = f"^[{_LETTERS}]+[{_PUNCTUATION}]*$"
_PROBE_TEXT = " Été, it's\tHERE!?\n\nnow;  12 (Again): done. "
_WORDS_PER_CALL = 1024


def text_encoder(tokenizer_json: bytes) -> Callable[[pa.Array], pa.Array]:
    """Return a function that encodes texts to lists of token ids, without special tokens.

    Word-level tokenizers (which mark word ends, ignore case and whitespace, and split off punctuation) are applied word
    by word with a cache, which is several times faster. All other tokenizers fall back to encoding full texts.
    """
    tokenizer = Tokenizer.from_buffer(tokenizer_json)
    probe = pa.array([_PROBE_TEXT])
    encode_full = partial(_encode_full_texts, tokenizer)
    encode_by_word = partial(
        _encode_by_word, WordCache(partial(_encode_words, tokenizer))
    )
    return (
        encode_by_word
        if getattr(tokenizer.model, "end_of_word_suffix", None)
        and encode_by_word(probe) == encode_full(probe)
        else encode_full
    )


def _encode_full_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    ids = [
        tokenizer.encode(text, add_special_tokens=False).ids
        for text in texts.to_pylist()
    ]
    return pa.array(ids, pa.list_(pa.int32()))


def _encode_by_word(cache: WordCache, texts: pa.Array) -> pa.Array:
    words = TokenizedTexts(texts)
    vocab = words.vocabulary
    is_plain = pc.match_substring_regex(words.vocabulary, _PLAIN_WORD)
    stems = pc.if_else(
        is_plain, pc.utf8_lower(pc.ascii_rtrim(vocab, _PUNCTUATION)), vocab
    )
    punctuation = pc.if_else(is_plain, pc.utf8_ltrim(vocab, _LETTERS), "")
    interleaved_ids = cache(pa.concat_arrays([stems, punctuation])).take(
        np.arange(2 * len(vocab)).reshape(2, -1).T.ravel()
    )
    ids_by_word = _concat_token_lists(interleaved_ids, np.arange(len(vocab) + 1) * 2)
    return _concat_token_lists(ids_by_word.take(words.codes), words.offsets)


def _concat_token_lists(token_lists: pa.Array, offsets: np.ndarray) -> pa.Array:
    return to_list_array(
        token_lists.flatten(), lengths_to_offsets(list_lengths(token_lists))[offsets]
    )


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.Array:
    ids = [np.zeros(0, np.int32)]
    counts = [np.zeros(0, np.int64)]
    for start in range(0, len(words), _WORDS_PER_CALL):
        batch = (
            words[start : start + _WORDS_PER_CALL]
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        encoded = tokenizer.encode(
            batch, is_pretokenized=True, add_special_tokens=False
        )
        ids.append(np.array(encoded.ids, np.int32))
        counts.append(
            np.bincount(np.array(encoded.word_ids, np.int64), minlength=len(batch))
        )
    return to_list_array(
        np.concatenate(ids), lengths_to_offsets(np.concatenate(counts))
    )
