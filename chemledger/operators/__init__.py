"""Operators: functions from DataFrames to DataFrames.

``views`` and ``lists`` read and prepare; ``verdicts`` classifies; ``ingest`` merges;
``profiles`` and ``extract`` turn raw sheets into facts; ``datasets`` and ``neighbours``
prepare training sets; ``numbering`` and ``dimensions`` are the shared building blocks.
"""
