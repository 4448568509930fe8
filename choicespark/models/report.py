"""Fit diagnostics: convergence status and dropped alternatives."""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from choicespark.models.newton import Solution
from choicespark.sources import files

logger = logging.getLogger(__name__)


def report_fit(
    spark: SparkSession,
    out_dir: str,
    model_name: str,
    solution: Solution,
    dropped_alts: Sequence[str] = (),
    **details: object,
) -> None:
    """Log the outcome of a fit, and keep it as ``<out_dir>/<model>_report.json``."""
    report = {
        "model": model_name,
        "converged": solution.converged,
        "iterations": solution.iterations,
        "nll": solution.loss,
        "dropped_alts": list(dropped_alts),
        **details,
    }
    report_json = json.dumps(report)
    logger.log(
        logging.INFO if solution.converged and not dropped_alts else logging.WARNING,
        "fit: %s",
        report_json,
    )
    files.write_text(spark, f"{out_dir}/{model_name}_report.json", report_json + "\n")
