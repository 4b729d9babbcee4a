"""Structured Streaming jobs over arriving survey export files."""

from tablewright.streaming.survey_streams import (
    clean_stream,
    daily_quality_stream,
    read_survey_stream,
    revisions_per_day_stream,
    run_until_caught_up,
    upsert_stream,
    watermarked_daily_counts,
)

__all__ = [
    "clean_stream",
    "daily_quality_stream",
    "read_survey_stream",
    "revisions_per_day_stream",
    "run_until_caught_up",
    "upsert_stream",
    "watermarked_daily_counts",
]
