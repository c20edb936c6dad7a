"""Text encoding with a vocabulary file from the `tokenizers` library."""

import json
from functools import cached_property
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from scenevault.llm.fragments import TOKEN_ID_DTYPE, FragmentCache, to_bytes_list
from scenevault.llm.texts import TextBatch

FRAGMENTS_PER_CALL = 256


class LibraryTokenizer:
    """Serializable tokenizer that does not require its vocabulary file on the executors.

    No special tokens are added, and special token strings in the input are encoded as plain text.
    """

    def __init__(self, path: str | Path) -> None:
        self.definition = Path(path).read_text(encoding="utf-8")
        self.n_ids = Tokenizer.from_str(self.definition).get_vocab_size()
        self.cache = (
            FragmentCache()
            if _uses_standard_pretokenizer(json.loads(self.definition))
            else None
        )

    def encode(self, texts: TextBatch) -> pa.Array:
        """Return the packed token ids for each text."""
        if self.cache:
            return self.cache.encode(texts, self._encode_fragments)
        encodings = (
            self._tokenizer.encode(text.decode(), add_special_tokens=False)
            for text in to_bytes_list(texts.between(texts.bounds))
        )
        return pa.array(
            [np.array(enc.ids, TOKEN_ID_DTYPE).tobytes() for enc in encodings],
            pa.large_binary(),
        )

    def _encode_fragments(self, fragments: list[bytes]) -> list[bytes]:
        """Encode fragments in batches, then split the token ids per fragment by byte offset."""
        encodings = (
            self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            for batch in batched(map(bytes.decode, fragments), FRAGMENTS_PER_CALL)
        )
        ids = np.fromiter(
            chain.from_iterable(enc.ids for enc in encodings), TOKEN_ID_DTYPE
        )
        fragment_ends = np.cumsum([0, *map(len, fragments)])
        offsets = np.searchsorted(
            np.cumsum(self._token_sizes[ids]), fragment_ends, "right"
        )
        offsets *= TOKEN_ID_DTYPE.itemsize
        return to_bytes_list(TextBatch(ids.view(np.uint8), offsets).between(offsets))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_sizes(self) -> np.ndarray:
        """Byte length of each token by id. Byte-level vocabularies use one character per byte."""
        vocabulary = self._tokenizer.get_vocab()
        sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        sizes[list(vocabulary.values())] = list(map(len, vocabulary))
        return sizes


def _uses_standard_pretokenizer(config: dict) -> bool:
    """Return whether the only preprocessing is splitting on the standard ByteLevel regex."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and all(token["special"] for token in config["added_tokens"])
    )
