"""Where the input folders of the tests lie."""

import os


def data_dir() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 input folders."""
    return os.environ["TEST_DATA_DIR"].rstrip("/")
