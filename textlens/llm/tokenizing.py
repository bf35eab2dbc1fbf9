"""A caching wrapper around the tokenizers library that encodes each distinct word only once."""

import json
import re
import string
import sys
from codecs import charmap_decode
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from textlens.llm.batches import Spans, flatten_values, list_array, lengths_to_offsets

SPAN_CACHE_SIZE = 1_000_000
REMEMBERED_BYTES = 32
# Latin letters with an optional leading space. Byte-level pre-tokenization never splits such a word.
LATIN_WORD_PATTERN = r"^ ?[A-Za-zÀ-ÖØ-öø-ɏ]+$"
WORDS_PER_CALL = 64
# A byte-level vocabulary maps the non-printable Latin-1 bytes to code points starting at U+0100.
NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
BYTE_TO_UNICODE = "".join(
    chr(256 + NON_PRINTABLE_BYTES.index(n) if n in NON_PRINTABLE_BYTES else n)
    for n in range(256)
)
# UTF-8 never uses this byte, so it is a safe sentinel for a line feed that follows a visible character.
LONE_LINE_FEED = 0xFF


def _is_standard_byte_level_bpe(config: dict) -> bool:
    """Return whether the tokenizer is byte-level BPE with the standard regex and encodes words independently."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        (pre_tokenizer.get("type"), model["type"]) == ("ByteLevel", "BPE")
        and pre_tokenizer["use_regex"]
        and not (
            pre_tokenizer["add_prefix_space"]
            or config["normalizer"]
            or model["ignore_merges"]
        )
        and not (model["continuing_subword_prefix"] or model["end_of_word_suffix"])
        and [token for token in model["vocab"] if BYTE_TO_UNICODE[0] in token]
        == [BYTE_TO_UNICODE[0]]
        and all(
            re.fullmatch(r"<[!-~]+>", token["content"])
            for token in config["added_tokens"]
        )
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in config["added_tokens"]
        )
    )


def _build_boundary_table(added_tokens: list[str]) -> np.ndarray:
    """Build a lookup table of the adjacent proxy bytes between which the standard pre-tokenizer always splits."""
    is_boundary = np.zeros((256, 256), bool)
    letters = list(string.ascii_letters.encode())
    whitespace_last_bytes = {
        char.encode()[-1]
        for char in filter(str.isspace, map(chr, range(sys.maxunicode)))
    }
    non_whitespace = [
        byte for byte in range(LONE_LINE_FEED) if byte not in whitespace_last_bytes
    ]
    is_boundary[np.ix_(non_whitespace, [*b" \n", LONE_LINE_FEED])] = True
    is_boundary[np.ix_(letters, list(string.punctuation.encode()))] = True
    is_boundary[LONE_LINE_FEED, letters] = True
    for token in map(str.encode, added_tokens):
        is_boundary[list(token[:-1]), list(token[1:])] = False
    return is_boundary


def _to_proxy_bytes(data: np.ndarray) -> np.ndarray:
    """Copy `data`, replacing the last byte of accented Latin-1 letters with `a` and lone line feeds with a sentinel."""
    proxy = data.copy()
    accented = np.flatnonzero(data[:-1] == 0xC3) + 1
    before_lf = np.flatnonzero(data[1:] == 0x0A)
    proxy[accented[~np.isin(data[accented], list("×÷".encode()))]] = ord("a")
    proxy[before_lf[(data[before_lf] > 0x20) & (data[before_lf] < 0x7F)] + 1] = (
        LONE_LINE_FEED
    )
    return proxy


def _encode_batch(tokenizer: Tokenizer, texts: list[str]) -> pa.ListArray:
    ids = [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]
    return list_array(
        np.fromiter(chain.from_iterable(ids), np.int32),
        lengths_to_offsets(list(map(len, ids))),
    )


class CachingTokenizer:
    """Produces the ids of `Tokenizer.encode(text, add_special_tokens=False)` without truncation, in bounded memory.

    Word-level caching applies only to standard byte-level BPE. Any other tokenizer falls back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        config = json.loads(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model_alone = Tokenizer(self.tokenizer.model)
        added_tokens = [token["content"] for token in config["added_tokens"]]
        self.separable = (
            _build_boundary_table(added_tokens)
            if _is_standard_byte_level_bpe(config)
            else None
        )
        self.spans, self.ids = pa.array([], pa.large_binary()), _encode_batch(
            self.tokenizer, []
        )

    def _ids_of_plain_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words in bulk with the bare BPE model, terminating each with a NUL byte, which is never merged."""
        word_list = words.to_numpy(zero_copy_only=False).tolist()
        chunks = (
            b"\0".join([*word_list[i : i + WORDS_PER_CALL], b""])
            for i in range(0, len(word_list), WORDS_PER_CALL)
        )
        unicode_chunks = [
            charmap_decode(chunk, "strict", BYTE_TO_UNICODE)[0] for chunk in chunks
        ]
        ids, _ = flatten_values(_encode_batch(self.model_alone, unicode_chunks))
        word_ends = np.flatnonzero(
            ids == self.tokenizer.token_to_id(BYTE_TO_UNICODE[0])
        )
        return list_array(
            np.delete(ids, word_ends),
            np.append(0, word_ends - np.arange(len(word_ends))),
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return one list of token ids per text. A null text yields an empty list."""
        if self.separable is None:
            return _encode_batch(self.tokenizer, texts.fill_null("").to_pylist())
        spans = Spans.cut(texts, self.separable, stand_ins=_to_proxy_bytes)
        batch_indices = pc.index_in(self.spans, spans.distinct)
        hits = batch_indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(spans.distinct)), hits)
        is_latin = np.array(
            pc.match_substring_regex(
                spans.distinct.take(misses).cast("large_string"), LATIN_WORD_PATTERN
            ),
            bool,
        )
        words = spans.distinct.take(misses[is_latin])
        others = spans.distinct.take(misses[~is_latin]).cast("large_string")
        word_token_ids = self._ids_of_plain_words(words)
        ids = pa.concat_arrays(
            [
                self.ids.filter(batch_indices.is_valid()),
                word_token_ids,
                _encode_batch(self.tokenizer, others.to_pylist()),
            ]
        )
        if len(self.spans) < SPAN_CACHE_SIZE:
            new_spans = pa.concat_arrays([words, others.cast("large_binary")])
            is_cacheable = pc.less_equal(pc.binary_length(new_spans), REMEMBERED_BYTES)
            self.spans = pa.concat_arrays([self.spans, new_spans.filter(is_cacheable)])
            self.ids = pa.concat_arrays(
                [self.ids, ids[len(hits) :].filter(is_cacheable)]
            )
        return spans.concatenate(
            ids.take(
                np.argsort(np.concatenate([hits, misses[is_latin], misses[~is_latin]]))
            )
        )
