"""Locate public tokenizer files, which are not bundled with the library."""

import os
from pathlib import Path

from journeykit.errors import MissingInputError

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def vocabulary_path(filename: str, folder: str | None = None) -> Path:
    """Return the path to ``filename`` in ``folder`` (default: ``$TOKENIZER_DIR``). Only the driver needs the file."""
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder or not Path(folder, filename).is_file():
        raise MissingInputError(
            f"there is no {filename} in {folder or f'${TOKENIZER_DIR_ENV_VAR}, which is not set'}"
        )
    return Path(folder, filename)
