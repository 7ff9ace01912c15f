"""A drop delivered as CSV and JSON files loads like the same drop in the archive."""

import json
import os


from pitwall.operators.tables import Warehouse
from pitwall.plans import ingest
from pitwall.plans.layout import processed_specs
from pitwall.sources.archive import RawArchive
from pitwall.sources.files import DropFolders
from pitwall.sources.schemas import DATASETS, RAW_SCHEMAS


def _json_default(v):
    return v.isoformat() if hasattr(v, "isoformat") else v


def _land_as_files(arch, root, file_date):
    """Write one archive drop in the delivery layouts: CSV with a header,
    headerless CSV parts, JSON lines (flat and nested) and JSON arrays."""
    base = f"{root}/{file_date}"
    for dataset in DATASETS:
        cols = [f.name for f in RAW_SCHEMAS[dataset].fields]
        df = arch.drop(dataset, file_date).select(*cols)
        # Spark's CSV writer trims blanks unless told not to; the data keeps them.
        csv = (df.write.option("ignoreLeadingWhiteSpace", "false")
               .option("ignoreTrailingWhiteSpace", "false"))
        if dataset in ("circuits", "races"):
            csv.option("header", "true").csv(f"{base}/{dataset}.csv")
        elif dataset == "lap_times":
            csv.option("header", "false").csv(f"{base}/lap_times")
        elif dataset in ("constructors", "drivers", "results"):
            df.coalesce(1).write.json(f"{base}/{dataset}.json")
        else:
            rows = [r.asDict(recursive=True) for r in df.collect()]
            if dataset == "pit_stops":
                os.makedirs(base, exist_ok=True)
                with open(f"{base}/pit_stops.json", "w") as fh:
                    json.dump(rows, fh, indent=2, default=_json_default)
            else:
                os.makedirs(f"{base}/qualifying", exist_ok=True)
                half = len(rows) // 2
                for i, part in enumerate((rows[:half], rows[half:])):
                    with open(f"{base}/qualifying/part{i}.json", "w") as fh:
                        json.dump(part, fh, indent=2, default=_json_default)


def test_file_drop_matches_archive_drop(spark, data_dir, scratch):
    arch = RawArchive(spark, f"{data_dir}/sf0.001")
    first = arch.list_drop_dates()[0]
    _land_as_files(arch, f"{scratch}/raw", first)
    files = DropFolders(spark, f"{scratch}/raw")
    assert files.has_drop(first)
    assert files.list_drop_dates() == [first]
    from_files = Warehouse(spark, f"{scratch}/a")
    from_archive = Warehouse(spark, f"{scratch}/b")
    ingest.ingest_batch(files, from_files, "test", first, report=False)
    ingest.ingest_batch(arch, from_archive, "test", first, report=False)
    for name, spec in processed_specs().items():
        cols = [c for c in spec.columns if c != "ingestion_date"]
        a = from_files.read(spec).select(*cols)
        b = from_archive.read(spec).select(*cols)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name
        assert a.count() > 0, name
