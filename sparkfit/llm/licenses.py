"""Built-in catalogue of licence texts and notices used by the licence scanner."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

# Ordered from least to most restrictive.
CATEGORIES = ("public_domain", "permissive", "copyleft", "restricted", "reserved")
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"


class LicenseText(NamedTuple):
    """One text variant of a licence, with its SPDX identifier and category."""

    license: str
    category: str
    text: str


# Published full texts of the short licences and standard headers of the long ones.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted{condition}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE
OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE."""
_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"

_BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution.

{third_clause}

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF
THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at"""

_GNU_HEADER = """This {work} is free software: you can redistribute it and/or modify it under the
terms of the GNU {name} as published by the Free Software Foundation, either version {version} of
the License, or (at your option) any later version."""

_MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License,
v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/."""

_UNLICENSE_HEADER = (
    "This is free and unencumbered software released into the public domain."
)

# GNU licences as (abbreviation, name, versions).
_GNU_LICENSES = (
    ("AGPL", "Affero General Public License", ("3",)),
    ("GPL", "General Public License", ("2", "3")),
    ("LGPL", "Lesser General Public License", ("2.1", "3")),
)
# Creative Commons licences as (code, name, category).
_CREATIVE_COMMONS_LICENSES = (
    ("BY", "Attribution", "permissive"),
    ("BY-NC", "Attribution-NonCommercial", "restricted"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "restricted"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "restricted"),
    ("BY-ND", "Attribution-NoDerivatives", "restricted"),
    ("BY-SA", "Attribution-ShareAlike", "copyleft"),
)
# Opening phrases used to generate one-line notices.
_NOTICE_SUBJECTS = (
    "",
    "This work is",
    "This project is",
    "This software is",
    "Text is",
)
_NOTICE_VERBS = ("available", "distributed", "licensed", "released")


def _iter_licenses() -> Iterator[tuple[str, str, list[str], list[str]]]:
    """Yield the SPDX identifier, category, common names and text variants of each licence."""
    yield "MIT", "permissive", ["MIT License", "MIT License (MIT)"], [
        _MIT,
        _MIT.split("\n\n")[0],
    ]
    isc_text = _ISC.format(condition=_ISC_CONDITION)
    yield "ISC", "permissive", ["ISC License"], [
        isc_text,
        isc_text.replace("and/or", "and"),
    ]
    yield "0BSD", "permissive", ["BSD Zero Clause License"], [_ISC.format(condition="")]
    for num_clauses, third_clause in ((2, ""), (3, _BSD_THIRD_CLAUSE)):
        variants = [_BSD.format(third_clause=third_clause)]
        yield f"BSD-{num_clauses}-Clause", "permissive", [
            f"BSD {num_clauses}-Clause License"
        ], variants
    apache_names = [
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    ]
    yield "Apache-2.0", "permissive", apache_names, [_APACHE_HEADER]
    yield "MPL-2.0", "copyleft", ["Mozilla Public License 2.0"], [_MOZILLA_HEADER]
    yield "Unlicense", "public_domain", [], [_UNLICENSE_HEADER]
    yield "CC0-1.0", "public_domain", ["CC0", "CC0 1.0 Universal"], []
    for abbrev, name, versions in _GNU_LICENSES:
        for version in versions:
            spdx_version = f"{float(version):.1f}"
            names = [
                f"GNU {name}, version {version}",
                f"GNU {name} v{spdx_version}",
                f"{abbrev}v{version}",
            ]
            works = ("library", "program")
            headers = [
                _GNU_HEADER.format(work=work, name=name, version=version)
                for work in works
            ]
            yield f"{abbrev}-{spdx_version}-only", "copyleft", [
                *names,
                f"{abbrev}-{spdx_version}",
            ], []
            yield f"{abbrev}-{spdx_version}-or-later", "copyleft", [
                f"{n} or later" for n in names
            ], headers
    for (code, name, category), version in product(
        _CREATIVE_COMMONS_LICENSES, ("3.0", "4.0")
    ):
        edition = "Unported" if version == "3.0" else "International"
        names = [f"Creative Commons {name} {version} {edition} License"]
        yield f"CC-{code}-{version}", category, names, []


def iter_license_texts() -> Iterator[LicenseText]:
    """Yield each licence's text variants, with and without a title, and its one-line notices."""
    yield LicenseText(ALL_RIGHTS_RESERVED, "reserved", "All rights reserved.")
    for spdx_id, category, names, variants in _iter_licenses():
        titles = [
            "",
            *(f"{article} {name}" for article in ("", "The") for name in names),
        ]
        titled_variants = product(titles, ("", "All rights reserved."), variants)
        connector = "under a" if spdx_id.startswith("CC-") else "under the terms of the"
        notices = product(
            _NOTICE_SUBJECTS,
            _NOTICE_VERBS,
            ("under", "under the", connector),
            [spdx_id, *names],
        )
        texts = [*map("\n".join, titled_variants), *map(" ".join, notices)]
        for text in (f"SPDX-License-Identifier: {spdx_id}", *texts):
            yield LicenseText(spdx_id, category, text)
