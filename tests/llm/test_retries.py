"""Tasks that die halfway and run again must neither lose nor double a row.

A local session retries tasks only if it was started that way, so this module runs in a process of
its own.
"""

import os
import subprocess
import sys
import uuid
from collections.abc import Callable
from pathlib import Path
from random import Random
from unittest.mock import patch

from pyspark import TaskContext

from contractlake import create_session
from contractlake.llm import batches, tiles, warc
from contractlake.llm.simhash import group_near_duplicates
from tests.llm.corpus import make_documents, random_text
from tests.samples import collect_rows

FAILURE_POINTS = {
    "slices": (batches, 0),
    "spanning_links": (tiles, 1),
    "_member": (warc, 5),
}


def inject_worker_crash(step: Callable, calls_survived: int, graves: Path) -> Callable:
    """`step`, but in a task's first attempt its worker ends without a word after some calls."""
    calls = []

    def run(*arguments: object) -> object:
        calls.append(None)
        if TaskContext.get().attemptNumber() == 0 and len(calls) > calls_survived:
            (graves / f"{step.__name__}-{uuid.uuid4().hex}.died").touch()
            os._exit(1)
        return step(*arguments)

    return run


def collect_results(archives: Path) -> list[list[tuple]]:
    random = Random(6)
    bodies = [random_text(random, 600) for _ in range(12)]
    docs = make_documents(f"{bodies[n % 12]} {n % 5 % 2}" for n in range(60))
    pages = docs.selectExpr("doc_id AS page_id", "source AS url", "text AS html")
    warc.write_archives(pages, str(archives), archive_bytes=2500)
    records = warc.read_archives(warc.list_archives(docs.sparkSession, str(archives)))
    index = collect_rows(
        warc.index_records(records), "page_key", "payload_digest", "refers_to"
    )
    return [collect_rows(group_near_duplicates(docs)), index]


def main(folder: Path) -> None:
    create_session(
        cores=2, conf={"spark.master": "local[4, 3]"}
    ).sparkContext.setLogLevel("OFF")
    undisturbed = collect_results(folder / "undisturbed")
    for name, (module, calls) in FAILURE_POINTS.items():
        patch.object(
            module, name, inject_worker_crash(getattr(module, name), calls, folder)
        ).start()
    assert (
        collect_results(folder / "disturbed") == undisturbed
        and len(undisturbed[1]) == 60
    )


def test_groups_and_archives_survive_workers_that_die_halfway(tmp_path):
    command = [sys.executable, "-m", __name__, str(tmp_path)]
    subprocess.run(command, cwd=Path(__file__).parents[2], check=True, timeout=600)
    assert {grave.name.partition("-")[0] for grave in tmp_path.glob("*.died")} == set(
        FAILURE_POINTS
    )


if __name__ == "__main__":
    main(Path(sys.argv[1]))
