"""Where the tests find their tables."""

from __future__ import annotations

import os


def data_dir(name: str) -> str:
    """A table folder (sf0.001, odd, ...) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)
