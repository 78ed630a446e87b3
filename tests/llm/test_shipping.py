"""Executors must be able to run operator code without the package installed."""

import pytest

from slotlake.llm.hamming_trie import NodePair
from slotlake.llm.licenses import LicenseScanner
from slotlake.llm.main_text import main_text
from slotlake.llm.pivots import PivotIndex
from slotlake.llm.simhash import SimHashConfig
from slotlake.llm.site_quality import TextModel
from tests.support import assert_self_contained


@pytest.mark.parametrize(
    "code", [NodePair, PivotIndex, LicenseScanner, SimHashConfig, TextModel, main_text]
)
def test_task_code_is_pickled_by_value(code):
    assert_self_contained(code)
