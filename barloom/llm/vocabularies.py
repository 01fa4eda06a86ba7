"""Path resolution for tokenizer files. The files are read on the driver and shipped to executors with the tasks."""

import os
from pathlib import Path

from barloom.errors import require


def vocabulary_path(name: str, folder: str | None = None) -> Path:
    """Return the path of the file ``name`` in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    require(
        bool(folder), "name the folder of the tokenizer files, or set TOKENIZER_DIR"
    )
    return Path(folder, name)
