"""A synthetic eight-row CSV export, small enough to compute expected results by hand."""

from __future__ import annotations

from pathlib import Path

HEADER = "Brief Title,Full Title,Organization Full Name,Overall Status,Study Type,Phases,Start Date,Conditions"
RECORDS = [
    'Alpha,Alpha long,Org A,COMPLETED,INTERVENTIONAL,PHASE1,2019-03-04,"Gout, GOUT|Anemia"',
    "Alpha,Alpha long,Org A,WITHDRAWN,INTERVENTIONAL,PHASE1,2019-03-04,Rickets",
    "Alpha,Alpha long,Org B,RECRUITING,INTERVENTIONAL,PHASE1,2019-03-04,Gout",
    "Alpha,Alpha long,Org A,COMPLETED,INTERVENTIONAL,PHASE2,2011-07,Gout",
    'Beta,,Org B,ENROLLING_BY_INVITATION,OBSERVATIONAL,NA,2031-01-01,"Lymphoma, B-Cell"',
    'Gamma,Gamma long,Org C,WITHHELD,OBSERVATIONAL,,junk,"MS, TB"',
    "Delta,Delta long,Org C,AVAILABLE,EXPANDED_ACCESS,,1916-01-01,",
    'Omega,Omega long,Org D,TEMPORARILY_NOT_AVAILABLE,EXPANDED_ACCESS,,,"c01,c02,c03,c04,c05,c06,c07,c08,c09,c10,c11"',
]
UNKNOWN_STATUS_RECORD = "Zeta,Zeta long,Org E,FOO,OBSERVATIONAL,,2020,Scurvy"


def write_export(path: Path, records: list[str] = RECORDS, header: str = HEADER) -> str:
    path.write_text("\n".join([header, *records, ""]), "utf-8")
    return str(path)
