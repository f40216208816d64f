"""Read tokenizer vocabulary files on the driver for broadcast to the executors."""

import os
from pathlib import Path

MAX_VOCABULARY_BYTES = 64 * 2**20


def read_vocabulary(path: str | None, default_filename: str) -> bytes:
    """Read the vocabulary at ``path``, defaulting to ``default_filename`` in ``TOKENIZER_DIR``."""
    if path is None:
        if not os.environ.get("TOKENIZER_DIR"):
            raise ValueError(
                f"Pass a vocabulary file, or set TOKENIZER_DIR to the folder of {default_filename}"
            )
        path = os.path.join(os.environ["TOKENIZER_DIR"], default_filename)
    size = os.path.getsize(path)
    if size > MAX_VOCABULARY_BYTES:
        raise ValueError(f"A vocabulary of {size} bytes is too large to broadcast")
    return Path(path).read_bytes()
