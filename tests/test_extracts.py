import datetime as dt
import os

import pytest

from casewatch.functions.numbers import parse_whole_number
from casewatch.operators.loading import CaseTable
from casewatch.plans import extracts as X
from casewatch.sources.extracts import read_lines, scan_extract_folder, scan_lines
from casewatch.streaming import FileProfiles

# Made-up extract files: repeated and re-sent ids, junk codes, an over-long
# line, a short line, and a second file with its first two columns swapped.
A_CSV = """NU_NOTIFIC;DT_NOTIFIC;CS_SEXO;EVOLUCAO;CLASSI_FIN;UTI;VACINA_COV;VACINA;SG_UF
1;2024-01-05;M;2;5;1;1;2;SP
2;2024-01-06;;;;;;;
3;2024-02-30;m;7;8;0;abc;NA;RJ
1;2024-03-01;F;1;1;2;2;1;MG
x;2024-03-01;F;1;1;2;2;1;MG
4;2024-03-02;F;3;2.0;2;2;1;BA
5;2024-03-03;F
6;2024-03-04;M;1;1;2;2;1;SP;extra
7.5;2024-03-05;M;1;1;2;2;1;SP"""

B_CSV = """DT_NOTIFIC;NU_NOTIFIC;CS_SEXO;EVOLUCAO;CLASSI_FIN;UTI;VACINA_COV;VACINA;SG_UF
2024-04-01;2;F;2;5;1;1;1;PR
2024-04-02;008;I;1;3;9;1;9;PR"""

EXPECTED = {
    (1, dt.date(2024, 1, 5), "Masculino", "Óbito", "SRAG por COVID-19", "Sim", "Sim", "Não", "SP"),
    (2, dt.date(2024, 1, 6), "Ignorado", "Ignorado", "SRAG não especificado", "Ignorado", "Ignorado", "Ignorado", None),
    (3, None, None, None, None, None, None, "Ignorado", "RJ"),
    (4, dt.date(2024, 3, 2), "Feminino", "Óbito por outras causas", "SRAG por outro vírus respiratório", "Não", "Não", "Sim", "BA"),
    (5, dt.date(2024, 3, 3), "Feminino", "Ignorado", "SRAG não especificado", "Ignorado", "Ignorado", "Ignorado", None),
    (8, dt.date(2024, 4, 2), "Ignorado", "Cura", "SRAG por outro agente etiológico", "Ignorado", "Sim", "Ignorado", "PR"),
}


def _write(folder, name, text, encoding="latin-1"):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "wb") as fh:
        fh.write(text.encode(encoding))


@pytest.fixture()
def landed(tmp_work):
    folder = os.path.join(tmp_work, "landed")
    _write(folder, "a.csv", A_CSV)
    _write(folder, "b.csv", B_CSV)
    _write(folder, "c.csv", "NU_NOTIFIC;DT_NOTIFIC")  # header only
    _write(folder, "notes.txt", "not an extract")
    os.makedirs(os.path.join(folder, "sub"))
    _write(os.path.join(folder, "sub"), "d.csv", "NU_NOTIFIC\n99")
    return folder


def test_scan_binds_by_name_and_skips_long_lines(spark, landed):
    scan = scan_extract_folder(spark, landed)
    rows = {(r.file_name, r.line_no): r for r in scan.rows.collect()}
    assert ("a.csv", 9) not in rows  # over-long line skipped
    assert rows[("a.csv", 8)].DT_NOTIFIC == "2024-03-03" and rows[("a.csv", 8)].UTI is None
    assert rows[("b.csv", 3)].NU_NOTIFIC == "008" and rows[("b.csv", 3)].DT_NOTIFIC == "2024-04-02"
    assert rows[("a.csv", 3)].CS_SEXO is None  # empty field is NULL
    assert rows[("a.csv", 2)].HOSPITAL is None  # absent column is NULL
    assert {f for f, _ in rows} == {"a.csv", "b.csv"}
    report = {r.file_name: r for r in scan.report.collect()}
    assert report["a.csv"].skipped_long == 1 and report["a.csv"].kept_rows == 8
    assert report["c.csv"].data_lines == 0


def test_load_first_row_wins_and_rerun_appends_nothing(spark, landed, tmp_work):
    table = CaseTable(spark, os.path.join(tmp_work, "table"))
    result = X.load_folder(spark, landed, table, os.path.join(tmp_work, "work"))
    assert {tuple(r) for r in result.appended.collect()} == EXPECTED
    audit = {r.file_name: (r.raw_rows, r.valid_ids, r.inserted) for r in result.audit.collect()}
    assert audit == {"a.csv": (8, 5, 5), "b.csv": (2, 2, 1), "c.csv": (0, 0, 0)}
    report = {r.file_name: tuple(r)[1:] for r in spark.read.parquet(
        os.path.join(tmp_work, "work", result.load_id, "scan_report")).collect()}
    assert report == {"a.csv": (9, 9, 8, 1), "b.csv": (9, 2, 2, 0), "c.csv": (2, 0, 0, 0)}
    again = X.load_folder(spark, landed, table, os.path.join(tmp_work, "work"))
    assert again.appended.count() == 0
    assert table.read().count() == 6


def test_quoted_fields_and_latin1(spark, tmp_work):
    folder = os.path.join(tmp_work, "q")
    _write(folder, "q.csv", 'NU_NOTIFIC;OBSERVA;SG_UF\n1;"a;""b"" ção";SP\n2;"' + "x" * 20000 + '";RJ\n3;"a;b";c;d')
    rows = {r.line_no: r for r in scan_extract_folder(spark, folder).rows.collect()}
    assert rows[2].OBSERVA == 'a;"b" ção' and rows[2].SG_UF == "SP"
    assert len(rows[3].OBSERVA) == 20000 and rows[3].SG_UF == "RJ"
    assert 4 not in rows


def test_missing_id_column_fails_naming_file(spark, tmp_work):
    folder = os.path.join(tmp_work, "bad")
    _write(folder, "a.csv", A_CSV)
    _write(folder, "z.csv", "DT_NOTIFIC;SG_UF\n2024-01-01;SP")
    with pytest.raises(ValueError, match="z.csv"):
        X.load_folder(spark, folder, CaseTable(spark, os.path.join(tmp_work, "t")), os.path.join(tmp_work, "w"))


def test_empty_folder_appends_nothing(spark, tmp_work):
    folder = os.path.join(tmp_work, "empty")
    os.makedirs(folder)
    result = X.load_folder(spark, folder, CaseTable(spark, os.path.join(tmp_work, "t")), os.path.join(tmp_work, "w"))
    assert result.appended.count() == 0 and result.audit.count() == 0


def test_profile_and_drift(spark, tmp_work):
    folder = os.path.join(tmp_work, "p")
    _write(folder, "f1.csv", "NU_NOTIFIC;UTI;SG_UF\n1;1;SP\n2;2;RJ")
    _write(folder, "f2.csv", "SG_UF;NU_NOTIFIC;UTI;EXTRA\nSP;3;1;x\nRJ;4;NA;")
    prof = {(r.file_name, r.column_name): r for r in X.profile_extract_files(spark, folder).collect()}
    assert prof[("f2.csv", "SG_UF")].position == 0
    assert prof[("f1.csv", "UTI")].sample_type == "integer"
    assert prof[("f2.csv", "UTI")].sample_type == "float" and prof[("f2.csv", "UTI")].drift
    assert prof[("f2.csv", "UTI")].non_null == 1
    assert prof[("f2.csv", "EXTRA")].position == 3 and prof[("f2.csv", "EXTRA")].baseline_type is None
    drift = [tuple(r) for r in X.type_drift(spark, folder).collect()]
    assert drift == [("f2.csv", "UTI", "integer", "float")]
    typed = X.csv_inferred_scan(spark, folder)
    assert dict(typed.dtypes)["NU_NOTIFIC"] == "bigint" and dict(typed.dtypes)["UTI"] == "double"


def test_a_sample_is_typed_by_its_own_rows(spark, tmp_work):
    folder = os.path.join(tmp_work, "s")
    _write(folder, "a.csv", "NU_NOTIFIC;UTI\n1;1\n2;2\n3;text\n99999999999999999999;1")
    sample = X.csv_inferred_scan(spark, folder, sample_rows=2)
    assert [(r.line_no, r.NU_NOTIFIC, r.UTI) for r in sample.orderBy("line_no").collect()] == [(2, 1, 1), (3, 2, 2)]
    whole = X.csv_inferred_scan(spark, folder)
    assert (whole.schema["NU_NOTIFIC"].dataType.typeName(), whole.schema["UTI"].dataType.typeName()) == ("double", "string")


def test_typed_tables_keep_to_themselves(spark, tmp_work):
    """Made-up files: one with bad values, one clean, one without rows."""
    folder, out = os.path.join(tmp_work, "t"), os.path.join(tmp_work, "typed")
    _write(folder, "bad.csv", "NU_NOTIFIC;UTI;SG_UF\n1;x;SP\n99999999999999999999;1;NA\n3;1;RJ;too long")
    _write(folder, "good.csv", "UTI;NU_NOTIFIC;EMPTY;HALF\n1;7;;1\n2;-8;NULL;")
    _write(folder, "none.csv", "NU_NOTIFIC;UTI")
    types = {(r.file_name, r.column_name): (r.position, r.inferred_type, r.non_null) for r in X.typed_extract_tables(spark, folder, out).collect()}
    assert types == {
        ("bad.csv", "NU_NOTIFIC"): (0, "float", 2), ("bad.csv", "UTI"): (1, "text", 2), ("bad.csv", "SG_UF"): (2, "text", 1),
        ("good.csv", "UTI"): (0, "integer", 2), ("good.csv", "NU_NOTIFIC"): (1, "integer", 2), ("good.csv", "EMPTY"): (2, "float", 0), ("good.csv", "HALF"): (3, "float", 1),
        ("none.csv", "NU_NOTIFIC"): (0, "text", 0), ("none.csv", "UTI"): (1, "text", 0),
    }
    good = spark.read.parquet(os.path.join(out, "file_name=good.csv"))
    assert good.dtypes == [("UTI", "bigint"), ("NU_NOTIFIC", "bigint"), ("EMPTY", "double"), ("HALF", "double")]
    assert sorted(map(tuple, good.collect())) == [(1, 7, None, 1.0), (2, -8, None, None)]
    bad = spark.read.parquet(os.path.join(out, "file_name=bad.csv"))
    assert sorted(map(tuple, bad.collect())) == [(1.0, "x", "SP"), (1e20, "1", None)]
    assert spark.read.parquet(os.path.join(out, "file_name=none.csv")).dtypes == [("NU_NOTIFIC", "string"), ("UTI", "string")]


def test_only_distinct_headers_reach_the_driver(spark, tmp_work):
    folder = os.path.join(tmp_work, "many")
    for i in range(300):
        _write(folder, f"{i:03}.csv", f"NU_NOTIFIC;SG_UF\n{i};SP" if i % 2 else f"SG_UF;NU_NOTIFIC\nSP;{i}")
    lines = read_lines(spark, folder)
    assert sorted(lines.layouts.values()) == [["NU_NOTIFIC", "SG_UF"], ["SG_UF", "NU_NOTIFIC"]]
    rows = scan_lines(lines).rows.select("NU_NOTIFIC", "SG_UF").collect()
    assert sorted(map(tuple, rows)) == sorted((str(i), "SP") for i in range(300))


def test_rebuilding_the_case_table(spark, landed, tmp_work):
    archived = spark.createDataFrame(
        # Made-up rows: an id also in a landed file, at an earlier and at the same place, and a new one.
        [("a.csv", 1, "1", "AC"), ("a.csv", 3, "2", "AM"), ("z.csv", 9, "77", "AP"), ("z.csv", 10, "x", "PA")],
        "src_file string, src_line long, NU_NOTIFIC string, SG_UF string",
    )
    table = CaseTable(spark, os.path.join(tmp_work, "rebuilt"))
    X.load_folder(spark, landed, table, os.path.join(tmp_work, "w"))
    rebuilt = X.rebuild_case_table(spark, archived, landed, table)
    assert {r.case_id: r.state for r in rebuilt.collect()} == {1: "AC", 2: "AM", 3: "RJ", 4: "BA", 5: None, 8: "PR", 77: "AP"}
    _write(landed, "no-id.csv", "DT_NOTIFIC\n2024-01-01")
    with pytest.raises(ValueError, match="no-id.csv"):
        X.rebuild_case_table(spark, archived.limit(0), landed, table)
    assert table.read().count() == 7


def test_profiles_of_files_that_land_one_by_one(spark, tmp_work):
    """Made-up files with shared values; each is read once."""
    files = {f"{k}.csv": ["NU_NOTIFIC;SG_UF"] + [f"{i};{'NA' if i % 4 == 0 else i % 27}" for i in range(1000 * k, 1000 * k + 3000)] for k in range(4)}
    together, apart = os.path.join(tmp_work, "together"), os.path.join(tmp_work, "apart")
    one_by_one = FileProfiles(spark, apart, os.path.join(tmp_work, "apart-state"))
    for name in sorted(files, reverse=True):
        _write(together, name, "\n".join(files[name]))
        _write(apart, name, "\n".join(files[name]))
        one_by_one.update()
        stored = os.path.join(apart, name)
        os.truncate(stored, 0)  # a file read again would show
    at_once = FileProfiles(spark, together, os.path.join(tmp_work, "together-state"))
    at_once.update()
    for profiles in (one_by_one, at_once):
        got = {(r.file_name, r.column_name): r for r in profiles.summary().collect()}
        assert len(got) == 10
        assert got["0.csv", "SG_UF"].non_null == 2250 and got[None, "SG_UF"].non_null == 9000
        assert got["0.csv", "SG_UF"].distinct_estimate == 27
        assert got[None, "NU_NOTIFIC"].distinct_estimate == pytest.approx(6000, rel=0.05)
    before = sorted(map(tuple, at_once.summary().collect()), key=str)
    at_once.update()
    assert sorted(map(tuple, at_once.summary().collect()), key=str) == before


def test_header_audit_matches_duckdb(spark, sf_dir):
    from tests.oracle import assert_same

    assert_same(X.header_audit(spark, sf_dir), sf_dir, X.HEADER_AUDIT_SQL)


def test_load_history(spark, landed, tmp_work):
    table = CaseTable(spark, os.path.join(tmp_work, "h"))
    first = X.load_folder(spark, landed, table, os.path.join(tmp_work, "hw"))
    X.load_folder(spark, landed, table, os.path.join(tmp_work, "hw"))
    hist = {r.load: r for r in table.history().collect()}
    assert hist[first.load_id].rows == 6 and hist[first.load_id].files == 2
    assert str(hist[first.load_id].first_notified_on) == "2024-01-05"
    assert sorted(r.rows for r in hist.values()) == [0, 6]  # the second load appended nothing


def test_quoted_headers_and_line_ends(spark, tmp_path):
    """Made-up files: a quoted header, Windows line ends, a blank line, a bare
    carriage return within a field, and no id column."""
    (tmp_path / "a.csv").write_bytes(b'"NU_NOTIFIC";"SG_UF"\r\n1;SP\r\n\r\n2;R\rJ\r\n')
    (tmp_path / "b.csv").write_bytes(b"SG_UF\nBA\n")
    rows = scan_extract_folder(spark, str(tmp_path), ("NU_NOTIFIC", "SG_UF"), required=()).rows
    got = sorted((r.file_name, r.line_no, r.NU_NOTIFIC, r.SG_UF) for r in rows.collect())
    assert got == [("a.csv", 2, "1", "SP"), ("a.csv", 3, None, None), ("a.csv", 4, "2", "R\rJ"), ("b.csv", 2, None, "BA")]


def test_whole_numbers(spark):
    texts = ["2.00000000001", "123\n", "2.0", "007", "7.", "-3", "2.5", "."]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_whole_number("t")).collect()
    assert [row[0] for row in rows] == [None, None, 2, 7, 7, -3, None, None]
