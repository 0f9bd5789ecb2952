import csv
import io
import os
import uuid

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from casewatch.sources.extracts import scan_extract_folder
from casewatch.sources.tables import RAW_FIELDS

# Made-up field text: Latin-1 letters, separators and quotes inside values.
FIELD = st.text(alphabet="ab çãÓ;\"1.", min_size=0, max_size=12)
HEADER = st.permutations(["NU_NOTIFIC", "DT_NOTIFIC", "CS_SEXO", "SG_UF", "OBSERVA"]).map(list)


def _line(fields):
    buf = io.StringIO()
    csv.writer(buf, delimiter=";", quotechar='"', doublequote=True, lineterminator="").writerow(fields)
    return buf.getvalue()


FILE = st.tuples(
    HEADER,
    st.lists(st.tuples(st.lists(FIELD, min_size=1, max_size=7)), min_size=0, max_size=8),
)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(FILE, min_size=1, max_size=3))
def test_scan_equals_python_csv(spark, tmp_path_factory, files):
    folder = str(tmp_path_factory.mktemp("scan") / uuid.uuid4().hex)
    os.makedirs(folder)
    expected = []
    for k, (header, rows) in enumerate(files):
        name = f"f{k}.csv"
        lines = [";".join(header)] + [_line(fields) for (fields,) in rows]
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write("\n".join(lines).encode("latin-1"))
        for i, (fields,) in enumerate(rows, start=2):
            parsed = next(csv.reader([lines[i - 1]], delimiter=";", quotechar='"', doublequote=True))
            if len(parsed) > len(header):
                continue
            rec = dict(zip(header, parsed))
            expected.append((name, i, *[(rec.get(c) or None) for c in RAW_FIELDS]))
    got = [tuple(r) for r in scan_extract_folder(spark, folder).rows.collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
