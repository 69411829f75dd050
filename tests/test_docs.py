"""Check that the documentation covers every ingest setting."""

import re
from dataclasses import fields
from pathlib import Path
from weirhouse.settings import IngestSettings

DOCS_DIR = Path(__file__).parent.parent / "docs"


def table_entries(page):
    """Return the names in the first column of a page's Markdown tables."""
    return set(
        re.findall(r"^\| `(\w+)` \|", (DOCS_DIR / page).read_text(), re.MULTILINE)
    )


def test_every_setting_is_documented():
    assert {setting.name for setting in fields(IngestSettings)} <= table_entries(
        "operations.md"
    )
