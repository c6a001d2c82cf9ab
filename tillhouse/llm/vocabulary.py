"""Load a byte-level BPE vocabulary from a `tokenizer.json` file."""

import json
from dataclasses import dataclass
from functools import cache
from pathlib import Path

import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

# Split pattern of the byte-level pre-tokenizer. BPE merges apply only within each match.
_PRETOKENIZER_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes indexed by id (`spellings`), and two encoders that produce identical ids.

    `fast` is several times faster, but its regex engine fails on a megabyte of whitespace, so use
    it only for text of bounded length. `general` handles any text.
    """

    spellings: pa.BinaryArray
    fast: tiktoken.Encoding
    general: Tokenizer
    longest_special: int


@cache
def load_vocabulary(path: str) -> Vocabulary:
    """Load a tokenizer file. Raises `ValueError` unless it is plain byte-level BPE on which both encoders agree."""
    config_json = Path(path).read_text(encoding="utf-8")
    config = json.loads(config_json)
    tokenizer = Tokenizer.from_str(config_json)
    if not (
        _is_plain_byte_level(config)
        and _ids_are_merge_ranks(config["model"], tokenizer)
    ):
        raise ValueError(
            f"{path} is not a plain byte-level BPE tokenizer whose ids follow its merges"
        )
    tokenizer.no_truncation()
    tokenizer.no_padding()
    special_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    symbol_to_byte = _bytes_by_symbol()
    regular_tokens = {
        token: token_id
        for token, token_id in config["model"]["vocab"].items()
        if token not in special_tokens
    }
    ranks = {
        bytes(map(symbol_to_byte.get, token)): token_id
        for token, token_id in regular_tokens.items()
    }
    id_to_bytes = {token_id: token for token, token_id in ranks.items()}
    id_to_bytes |= {
        token_id: token.encode() for token, token_id in special_tokens.items()
    }
    return Vocabulary(
        spellings=pa.array(
            [
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 1)
            ],
            pa.binary(),
        ),
        fast=tiktoken.Encoding(
            path,
            pat_str=_PRETOKENIZER_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        ),
        general=tokenizer,
        longest_special=max(
            (len(token.encode()) for token in special_tokens), default=0
        ),
    )


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    special_tokens = sorted(token["content"] for token in added_tokens)
    return (
        model["type"] == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and config["normalizer"] is None
        and pre_tokenizer.get("type")
        == (config["decoder"] or {}).get("type")
        == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        )
        and not any(map(str.startswith, special_tokens[1:], special_tokens))
    )


def _ids_are_merge_ranks(model: dict, tokenizer: Tokenizer) -> bool:
    """Check whether merging by lowest token id is equivalent to applying the merge list in order.

    This holds if ids increase along the merge list and every token's bytes encode to that token.
    """
    merged_tokens = [
        "".join(merge.split(" ") if isinstance(merge, str) else merge)
        for merge in model["merges"]
    ]
    token_ids = [model["vocab"][token] for token in merged_tokens]
    special_tokens = {
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    }
    tokenize = tokenizer.model.tokenize
    return token_ids == sorted(set(token_ids)) and all(
        len(tokenize(token)) == 1 for token in model["vocab"].keys() - special_tokens
    )


def _bytes_by_symbol() -> dict[str, int]:
    """Map vocabulary symbols to bytes. Visible Latin-1 bytes represent themselves; the rest use U+0100 onwards."""
    visible_bytes = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20
    ]
    remapped_bytes = [byte for byte in range(256) if byte not in visible_bytes]
    return {chr(byte): byte for byte in visible_bytes} | {
        chr(256 + i): byte for i, byte in enumerate(remapped_bytes)
    }
