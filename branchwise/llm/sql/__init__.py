"""DuckDB SQL that states independently what some corpus jobs return, over views named after the tables."""

from __future__ import annotations

from pathlib import Path


def statement(job: str) -> str:
    return (Path(__file__).parent / f"{job}.sql").read_text()
