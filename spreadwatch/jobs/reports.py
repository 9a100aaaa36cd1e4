"""Helpers for logging and aggregating the summary reports that jobs return."""

from __future__ import annotations

import logging
import operator
from collections.abc import Callable, Iterable
from dataclasses import astuple
from functools import reduce, wraps
from typing import ParamSpec, TypeVar

Arguments = ParamSpec("Arguments")
Report = TypeVar("Report")


def reported(job: Callable[Arguments, Report]) -> Callable[Arguments, Report]:
    """Log the job's report, so it is visible even when a streaming query discards the return value."""

    @wraps(job)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> Report:
        report = job(*args, **kwargs)
        logging.getLogger(job.__module__).info("%s", report)
        return report

    return wrapper


def total(initial: Report, reports: Iterable[Report]) -> Report:
    """Sum reports field by field, starting from ``initial``. All fields must be counts."""

    def add_reports(acc: Report, report: Report) -> Report:
        return type(acc)(*map(operator.add, astuple(acc), astuple(report)))

    return reduce(add_reports, reports, initial)
