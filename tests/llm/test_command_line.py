"""Tests for the corpus report CLI commands."""

from shelfline.cli import discover_jobs, build_parser
from shelfline.llm import queries


def test_help_lists_every_report_command():
    help_text = build_parser([queries]).format_help()
    assert [name in help_text for name in discover_jobs([queries])] == [True] * 10
