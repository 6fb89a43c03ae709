"""Text templates for detecting common licences: SPDX tags, standard notices and full licence texts."""

from collections.abc import Iterator
from importlib import resources
from typing import NamedTuple


class Template(NamedTuple):
    """A reference text for a licence. Each licence may have several templates."""

    license: str
    text: str


# Indicates that no licence is granted. Many licensed files contain this notice too, so any real licence takes precedence.
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

_GNU_NOTICE = """This program is free software: you can redistribute it and/or modify it under the terms of the {name}
as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list
of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution. {third_clause} THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY
EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR
A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY
OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice
and this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS
PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT
HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_APACHE_NOTICE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at"""

_ASF_HEADER = """Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements. See
the NOTICE file distributed with this work for additional information regarding copyright ownership. The ASF licenses
this file to you under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
with the License. You may obtain a copy of the License at"""

# The AGPL is the GPL plus one extra section, so match on its title to distinguish the two.
_AFFERO_TITLE = "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""

_MOZILLA_NOTICE = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at"""

_OLD_MOZILLA_NOTICE = """The contents of this file are subject to the Mozilla Public License Version 1.1 (the
"License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at"""

# Maps each GNU licence's SPDX identifier to its name and version.
_GNU_LICENSES = {
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
}

# Maps SPDX identifiers to the names used in one-line notices.
_LICENSE_NAMES = {
    "Apache-2.0": "the Apache License, Version 2.0",
    "BSD-2-Clause": "the BSD 2-Clause License",
    "BSD-3-Clause": "the BSD 3-Clause License",
    "CC-BY-4.0": "CC BY 4.0",
    "CC-BY-NC-4.0": "CC BY-NC 4.0",
    "CC-BY-SA-4.0": "CC BY-SA 4.0",
    "CC0-1.0": "CC0 1.0 Universal",
    "ISC": "the ISC License",
    "MIT": "the MIT License",
    "MPL-2.0": "the Mozilla Public License, Version 2.0",
    **{
        spdx: f"the {name}, version {version}"
        for spdx, (name, version) in _GNU_LICENSES.items()
    },
}

_NOTICE_PREFIXES = ("Licensed under", "Released under", "This work is licensed under")

# Licences whose full text is bundled in the license_texts directory.
_FULL_TEXT_LICENSES = "Apache-2.0 CC0-1.0 GPL-1.0 GPL-2.0 GPL-3.0 LGPL-2.0 LGPL-2.1 LGPL-3.0 MPL-1.1 MPL-2.0".split()


def _load_full_text_templates(spdx: str) -> Iterator[Template]:
    """Yield the full licence text, plus a variant without the "how to apply" appendix (if any), which many copies omit."""
    text = (
        resources.files(__package__)
        .joinpath("license_texts", f"{spdx}.txt")
        .read_text(encoding="utf-8")
    )
    yield Template(spdx, text)
    terms, end_marker, appendix = text.partition("END OF TERMS AND CONDITIONS")
    if appendix:
        yield Template(spdx, terms + end_marker)


TEMPLATES = (
    *(
        Template(spdx, f"{prefix} {name}.")
        for spdx, name in _LICENSE_NAMES.items()
        for prefix in _NOTICE_PREFIXES
    ),
    *(Template(spdx, f"SPDX-License-Identifier: {spdx}") for spdx in _LICENSE_NAMES),
    *(
        Template(spdx, _GNU_NOTICE.format(name=name, version=version))
        for spdx, (name, version) in _GNU_LICENSES.items()
    ),
    *(
        template
        for spdx in _FULL_TEXT_LICENSES
        for template in _load_full_text_templates(spdx)
    ),
    Template("AGPL-3.0", _AFFERO_TITLE),
    Template("Apache-2.0", _APACHE_NOTICE),
    Template("Apache-2.0", _ASF_HEADER),
    Template("BSD-2-Clause", _BSD.format(third_clause="")),
    Template("BSD-3-Clause", _BSD.format(third_clause=_BSD_THIRD_CLAUSE)),
    Template("ISC", _ISC_GRANT),
    Template("MIT", _MIT),
    Template("MPL-1.1", _OLD_MOZILLA_NOTICE),
    Template("MPL-2.0", _MOZILLA_NOTICE),
    Template(
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    Template(ALL_RIGHTS_RESERVED, "All rights reserved."),
)
