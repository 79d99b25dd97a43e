"""A lossless tokenizer that returns the character offsets of each token."""

import base64
import re
from collections.abc import Sequence
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# Byte-level BPE pre-tokenization pattern: contractions, words, numbers, symbols and whitespace.
_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Texts with whitespace or non-whitespace runs this long bypass tiktoken, which is slow on them or
# overflows its stack.
_LONG_RUN_LENGTH = 1024
_LONG_RUN_PATTERN = re.compile(rf"\s{{{_LONG_RUN_LENGTH}}}|\S{{{_LONG_RUN_LENGTH}}}")


class OffsetTokenizer:
    """A tokenizer loaded from a JSON file and extended with ``special_tokens``.

    For byte-level BPE, ``ranks_path`` can point to a ``.tiktoken`` file with the same vocabulary,
    which produces identical tokens several times faster. Only the file contents are serialised to
    tasks, and each worker process parses them once.
    """

    def __init__(
        self,
        path: str,
        special_tokens: Sequence[str] = (),
        ranks_path: str | None = None,
    ):
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.add_special_tokens(list(special_tokens))
        added = tokenizer.get_added_tokens_decoder()
        self.controls = [token.content for token in added.values() if token.special]
        self._added = tuple(
            (token.content, token_id) for token_id, token in added.items()
        )
        self._definition = tokenizer.to_str()
        self._ranks = Path(ranks_path).read_bytes() if ranks_path else None
        if self._ranks:
            encoding = _load_rank_encoder(self._ranks, self._added).encoding
            ids = list(range(tokenizer.get_vocab_size()))
            decoded_vocab = tokenizer.decode(ids, skip_special_tokens=False)
            if encoding.n_vocab != len(ids) or encoding.decode(ids) != decoded_vocab:
                raise ValueError(f"{ranks_path} does not hold the vocabulary of {path}")

    def __getstate__(self) -> dict:
        return {
            name: v
            for name, v in vars(self).items()
            if name not in ("_general", "_by_rank")
        }

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and ``(start, end)`` offsets, which overlap if tokens share a character."""
        if self._ranks and not any(
            _LONG_RUN_PATTERN.match(text, pos)
            for pos in range(0, len(text), _LONG_RUN_LENGTH)
        ):
            return self._by_rank.encode(text)
        encoding = self._general.encode(text, add_special_tokens=False)
        return np.array(encoding.ids, np.int32), np.array(
            encoding.offsets, np.int64
        ).reshape(-1, 2)

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids to text, including special tokens."""
        if self._ranks:
            return self._by_rank.encoding.decode(ids.tolist())
        return self._general.decode(ids.tolist(), skip_special_tokens=False)

    @cached_property
    def _general(self) -> Tokenizer:
        return _parse_tokenizer(self._definition)

    @cached_property
    def _by_rank(self) -> "_RankEncoder":
        return _load_rank_encoder(self._ranks, self._added)


class _RankEncoder:
    """A tiktoken encoder that derives offsets from token lengths, since byte-level BPE is lossless."""

    def __init__(self, rank_file: bytes, added: tuple[tuple[str, int], ...]):
        lines = map(bytes.split, rank_file.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.encoding = tiktoken.Encoding(
            "ranks",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=dict(added),
        )
        self._begun, self._touched = np.zeros((2, self.encoding.n_vocab), np.int64)
        for token, token_id in [
            *ranks.items(),
            *((text.encode(), added_id) for text, added_id in added),
        ]:
            is_continuation = [byte >> 6 == 0b10 for byte in token]
            self._begun[token_id] = is_continuation.count(False)
            self._touched[token_id] = is_continuation.count(False) + any(
                is_continuation[:1]
            )

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        ids = self.encoding.encode_to_numpy(text, allowed_special="all").astype(
            np.int32
        )
        ends = self._begun[ids].cumsum()
        return ids, np.stack([ends - self._touched[ids], ends], axis=1)


@lru_cache(maxsize=2)
def _parse_tokenizer(definition: str) -> Tokenizer:
    return Tokenizer.from_str(definition)


@lru_cache(maxsize=2)
def _load_rank_encoder(
    rank_file: bytes, added: tuple[tuple[str, int], ...]
) -> _RankEncoder:
    return _RankEncoder(rank_file, added)
