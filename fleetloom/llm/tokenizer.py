"""Tokenizer loading helpers. Loaded tokenizers are broadcast, so executors don't need access to the files."""

import os

from tokenizers import Tokenizer


def get_tokenizer_path(file_name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a tokenizer file. The directory defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], file_name)


def load_tokenizer(tokenizer_file: str) -> Tokenizer:
    """Load a tokenizer with truncation and padding disabled."""
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def encode_text(tokenizer: Tokenizer, text: str) -> list[int]:
    """Encode text to token IDs without adding special tokens. Single-threaded by default, as a task has one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
