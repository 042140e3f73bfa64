"""Patterns for training-log lines.

Metric lines look like ``{'loss': '4.606', 'grad_norm': '2.5', 'learning_rate': '1.6e-05', 'epoch': '0.42'}``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The loss pattern of the training loop: quoted key, optional white space, quoted digits and dots.
LOSS_PATTERN = r"'loss':\s*'([0-9.]+)'"
EVAL_LOSS_PATTERN = r"'eval_loss':\s*'([0-9.]+)'"
RECORD_KEY = r"'loss'\s*:"
TOTAL_STEPS_PATTERN = r"Total steps = ([0-9]+)"
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
LOG_NAME_TS = r"training_([0-9]{8}_[0-9]{6})[^/]*$"  # in the file's name, not in a folder's


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def decimal_text(text: Column) -> Column:
    """Digits-and-dots text read as a number, null when it is not one (1.2.3, a lone dot)."""
    return F.when(text.rlike(r"^([0-9]+\.?[0-9]*|\.[0-9]+)$"), text.try_cast("double"))


def loss_point(line: Column | str) -> Column:
    """Loss of the first 'loss': '...' match on the line, or null."""
    return decimal_text(F.regexp_extract(_c(line), LOSS_PATTERN, 1))


def may_hold_loss(line: Column | str) -> Column:
    """Cheap substring test that every line with a loss point passes; run before the regular expression."""
    return _c(line).contains("'loss'")


def eval_loss(line: Column | str) -> Column:
    return decimal_text(F.regexp_extract(_c(line), EVAL_LOSS_PATTERN, 1))


def is_record(line: Column | str) -> Column:
    """The line holds the key 'loss' followed by a colon (eval_loss and train_loss do not count)."""
    return _c(line).rlike(RECORD_KEY)


def record_value(line: Column | str, key: str) -> Column:
    """Value after 'key': (quoted or not) as a number with optional sign and exponent; null otherwise."""
    raw = F.regexp_extract(_c(line), rf"'{key}':\s*'?([^',}}\s]*)", 1)
    return F.when(raw.rlike(NUMBER_PATTERN), raw.try_cast("double"))


def total_steps(line: Column | str) -> Column:
    v = F.regexp_extract(_c(line), TOTAL_STEPS_PATTERN, 1)
    return F.when(v != "", v.try_cast("long"))
