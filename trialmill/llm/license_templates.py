"""Templates and phrases for licence detection. Template labels are lower-case SPDX identifiers."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """A licence notice. ``key_phrases`` are the parts of its text that a file must contain word for word."""

    label: str
    text: str
    key_phrases: tuple[str, ...]


# Phrases that are reported wherever they occur, mapped to the licence family they indicate.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# The standard notices and opening sentences of widely used licences.
_NOTICES = [
    LicenseTemplate(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        ("Apache License", "2.0"),
    ),
    LicenseTemplate(
        "apache-2.0",
        "http://www.apache.org/licenses/LICENSE-2.0",
        ("apache.org/licenses/LICENSE-2.0",),
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
        ("Redistribution and use", "are permitted"),
    ),
    LicenseTemplate(
        "bsl-1.0",
        "Distributed under the Boost Software License, Version 1.0",
        ("Boost Software License",),
    ),
    LicenseTemplate("cc0-1.0", "CC0 1.0 Universal", ("CC0 1.0",)),
    LicenseTemplate(
        "epl-2.0",
        "under the terms of the Eclipse Public License 2.0",
        ("Eclipse Public License", "2.0"),
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
        ("with or without fee is hereby granted", "above copyright notice"),
    ),
    LicenseTemplate("mit", "under the MIT License", ("MIT License",)),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
        ("Permission is hereby granted", "without restriction"),
    ),
    LicenseTemplate(
        "mpl-2.0",
        "the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public License", "2.0"),
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered software", "public domain"),
    ),
]

# The GNU licences with their versions, and the optional terms of the Creative Commons licences.
_GNU_LICENSES = {
    "agpl": ("GNU Affero General Public License", ["3.0"]),
    "gfdl": ("GNU Free Documentation License", ["1.2", "1.3"]),
    "gpl": ("GNU General Public License", ["2.0", "3.0"]),
    "lgpl": ("GNU Lesser General Public License", ["2.1", "3.0"]),
}
_CC_LICENSES = {
    "by": "Attribution",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nd": "Attribution-NoDerivatives",
    "by-sa": "Attribution-ShareAlike",
}


def _gnu_notices() -> Iterator[LicenseTemplate]:
    for family, (name, versions) in _GNU_LICENSES.items():
        for version in versions:
            label = f"{family}-{version}"
            key_phrases = (name, f"version {version.removesuffix('.0')}")
            yield LicenseTemplate(
                label, "under the {}, {}".format(*key_phrases), key_phrases
            )
            yield LicenseTemplate(
                label,
                "the {} as published by the Free Software Foundation, either {}".format(
                    *key_phrases
                ),
                key_phrases,
            )


def _creative_commons_notices() -> Iterator[LicenseTemplate]:
    for terms, name in _CC_LICENSES.items():
        for version in ("3.0", "4.0"):
            for variant in (
                f"CC {terms}",
                f"Creative Commons {name}",
                f"creativecommons.org/licenses/{terms}",
            ):
                yield LicenseTemplate(
                    f"cc-{terms}-{version}",
                    f"{variant} {version}",
                    (f"{variant} {version}",),
                )


def standard_templates() -> list[LicenseTemplate]:
    """Return the built-in notices, plus an SPDX tag template for each distinct label."""
    notices = [*_NOTICES, *_gnu_notices(), *_creative_commons_notices()]
    tags = {
        notice.label: f"SPDX-License-Identifier: {notice.label}" for notice in notices
    }
    return notices + [
        LicenseTemplate(label, tag, (tag,)) for label, tag in tags.items()
    ]
