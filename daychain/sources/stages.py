"""Resumable job stages that can be skipped or safely rerun after a restart."""

import json
import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession

from daychain.sources.files import HadoopFiles

COMPLETION_MARKER_FILE = "_finished.json"

_STAGE_METADATA_DIR = ".stages"

log = logging.getLogger(__name__)


class Stage(NamedTuple):
    """The ``token`` of the run that completed a stage, and its ``result`` (None if skipped)."""

    token: str
    result: Any = None


def run_stage(
    spark: SparkSession,
    outputs: Sequence[str],
    write: Callable[[], object],
    *,
    parameters: Mapping[str, object] | None = None,
    after: str | None = None,
) -> Stage:
    """Call ``write`` to create the ``outputs`` directories, unless an earlier run completed them.

    Pass the returned token as ``after`` to downstream stages so that they rerun whenever this
    stage does.

    A completion marker is written last. Incomplete or stale output is moved to a hidden sibling
    directory; nothing is deleted. Raises ``FileExistsError`` if an output directory was not created
    by a stage, or was completed with different ``parameters``.
    """
    fs = HadoopFiles(spark)
    serialized_params = {name: str(value) for name, value in (parameters or {}).items()}
    marker_path = f"{outputs[0]}/{COMPLETION_MARKER_FILE}"

    if fs.exists(marker_path):
        marker = json.loads(fs.read_text(marker_path))
        if marker["parameters"] != serialized_params:
            raise FileExistsError(f"{outputs[0]} was made with {marker['parameters']}")
        if marker["after"] == after and all(map(fs.exists, outputs[1:])):
            log.info("reusing %s", outputs[0])
            return Stage(marker["token"])

    for output in outputs:
        _prepare_output(fs, output)
    result = write()
    marker = {"token": uuid4().hex, "after": after, "parameters": serialized_params}
    fs.write_text(marker_path, json.dumps(marker, indent=2))
    return Stage(marker["token"], result)


def list_finished_stages(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield the names of completed stage directories under ``parent``, in descending order."""
    fs = HadoopFiles(spark)
    for name in reversed(fs.names_in(parent)):
        if name != _STAGE_METADATA_DIR and is_finished(fs, f"{parent}/{name}"):
            yield name


def is_finished(fs: HadoopFiles, path: str) -> bool:
    """Return whether ``path`` contains a completion marker."""
    return fs.exists(f"{path}/{COMPLETION_MARKER_FILE}")


def _prepare_output(fs: HadoopFiles, output: str) -> None:
    """Mark ``output`` as stage-owned before writing, or move a previous run's output aside."""
    parent, separator, name = output.rstrip("/").rpartition("/")
    metadata_prefix = f"{parent}{separator}{_STAGE_METADATA_DIR}/{name}"
    if not fs.exists(output):
        fs.touch(f"{metadata_prefix}.started")
    elif fs.exists(f"{metadata_prefix}.started"):
        backup_path = f"{metadata_prefix}.abandoned-{uuid4().hex}"
        log.warning(
            "%s is unfinished or outdated; moving it to %s", output, backup_path
        )
        fs.rename(output, backup_path)
    else:
        raise FileExistsError(
            f"{output} exists, but no earlier run of this job made it"
        )
