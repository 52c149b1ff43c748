"""People registered under several ids; all names and dates are made up for the tests."""

import pytest

from carelake.operators.groups import connected_groups
from carelake.plans import linkage
from tests.helpers import bronze_table

HEADER = "Id,FIRST,LAST,BIRTHDATE,BIRTHPLACE,GENDER,RACE,ETHNICITY"
# Fifteen people without a double, so that the table shows how seldom details agree by chance.
OTHERS = [f"z{i},Na{c * 5}{i},Su{c * 6}{i},19{50 + i}-01-{10 + i},Town {c},{'MF'[i % 2]},{'vw'[i % 3 == 0]},{'no'[i % 4 == 0]}"
          for i, c in enumerate("abcdefghijklmno")]


def linked(spark, *people):
    patients = bronze_table(spark, "patients", "\n".join([HEADER, *people, *OTHERS]))
    return patients, linkage.linked_patients(patients)


def pairs(links):
    return sorted((r.ID_A, r.ID_B) for r in links.collect())


@pytest.mark.parametrize("common", [1000, 1])
def test_a_changed_letter_and_missing_details_do_not_hide_a_person(spark, monkeypatch, common):
    monkeypatch.setattr(linkage, "COMMON_NAME", common)
    _, links = linked(
        spark, "A1·,Marten,Olgrave,1980-02-03,Millton,M,w,n", "a2,·MARTEN,Olgrive,,millton·,M,w,n", "a3,Morten,Olgrave,1980-02-03,,M,w,n",
        "b1,Sella,Quarn,1971-05-06,Ironwick,F,w,n", "b2,Sella,Quarn,1999-07-08,Seaham,F,v,o",  # namesakes
        "c1,Tonna,Breck,1985-01-01,Oakham,F,w,n", "c2,Ullric,Breck,1985-01-01,Oakham,M,w,n",  # twins
        "d1,Wenda,,1985-01-01,Oakham,F,w,n", "d2,Wenda,,1985-01-01,Oakham,F,w,n")  # no last name
    # Under a common name, a2 and a3 agree in no decisive detail; they stay connected through a1.
    expected = [("a1", "a2"), ("a1", "a3")]
    found = pairs(links)
    assert [p for p in found if p != ("a2", "a3")] == expected
    assert all(0.5 <= r.PROBABILITY <= 1 for r in links.collect())


def test_rows_of_one_id_are_one_patient(spark):
    _, links = linked(spark, "a1,Marten,Olgrave,1980-02-03,Millton,M,w,n", "A1·,Marten,Olgrave,1980-02-03,Millton,M,w,n",
                      "a1,Marten,Olgrave,,,M,w,n", "a2,Marten,Olgrave,1980-02-03,Millton,M,w,n")
    assert pairs(links) == [("a1", "a2")]


def test_stored_people_follow_chains_of_links(spark, scratch):
    patients, _ = linked(spark, "p3,Marten,Olgrave,1980-02-03,Millton,M,w,n", "p2,Marxen,Olgrave,1980-02-03,Millton,M,w,n",
                         "p1,Marxen,Olgxxve,1980-02-03,Millton,M,w,n")
    links = linkage.store_linked_patients(patients, scratch)
    assert pairs(links) == [("p1", "p2"), ("p2", "p3")]  # p1 and p3 differ by three letters
    people = {r.PATIENT_KEY: r.PERSON_KEY for r in spark.read.parquet(f"{scratch}/people").collect()}
    assert people == {f"z{i}": f"z{i}" for i in range(15)} | {"p1": "p1", "p2": "p1", "p3": "p1"}


def test_no_patients_no_links(spark):
    assert linkage.linked_patients(bronze_table(spark, "patients", HEADER)).collect() == []


def test_groups_of_chains_loops_and_single_ids(spark):
    chain = [(f"n{i:02d}", f"n{i + 1:02d}") for i in range(20)]
    links = spark.createDataFrame([*chain, ("x", "y"), ("y", "w"), ("w", "x"), ("x", "x")], "a string, b string")
    ids = spark.createDataFrame([(f"n{i:02d}",) for i in range(21)] + [(c,) for c in "wxyz"], "id string")
    found = {r["id"]: r["group"] for r in connected_groups(ids, links).collect()}
    assert found == {f"n{i:02d}": "n00" for i in range(21)} | {"w": "w", "x": "w", "y": "w", "z": "z"}
