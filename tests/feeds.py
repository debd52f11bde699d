"""Small hand-written raw feeds for tests. All values are made up for the tests."""

from aqualake.plans.file_star import RESULT_RAW_COLUMNS, SAMPLE_RAW_COLUMNS, STATION_RAW_COLUMNS


def _frame(spark, columns, rows):
    cols = list(columns) + ["source_file"]
    full = [tuple(r.get(c) for c in cols) for r in rows]
    return spark.createDataFrame(full, ", ".join(f"{c} string" for c in cols))


def samples(spark, rows):
    base = {"cddept": "58", "nomcommuneprinc": "VILLE", "heureprel": "08h45", "conclusionprel": "ok",
            "plvconformitebacterio": "C", "plvconformitechimique": "C", "source_file": "DIS_PLV_2024.txt"}
    return _frame(spark, SAMPLE_RAW_COLUMNS, [{**base, **r} for r in rows])


def results(spark, rows):
    base = {"cddept": "58", "cdparametresiseeaux": "PH", "libmajparametre": "PH", "libminparametre": "ph",
            "valtraduite": "7,5", "source_file": "DIS_RESULT_2024.txt"}
    return _frame(spark, RESULT_RAW_COLUMNS, [{**base, **r} for r in rows])


def stations(spark, rows):
    base = {"nomcommune": "VILLE", "nomreseau": "RESEAU", "source_file": "DIS_COM_UDI_2024.txt"}
    return _frame(spark, STATION_RAW_COLUMNS, [{**base, **r} for r in rows])
