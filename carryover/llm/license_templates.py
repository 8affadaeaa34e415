"""Text, header and notice templates for common public licences, by SPDX identifier."""

from __future__ import annotations

from collections.abc import Iterator
from importlib.resources import files
from itertools import product
from pathlib import Path
from typing import NamedTuple


class Template(NamedTuple):
    """Reference text for matching a licence; ``kind`` is ``text``, ``header`` or ``notice``.

    ``marks`` are required phrases of two or more words that distinguish the text from related
    licences. A passage must contain all of them to match, regardless of its similarity score.
    """

    license: str
    kind: str
    text: str
    marks: tuple[str, ...] = ()


# Full texts of short licences, without their copyright lines.
_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted, provided that the above copyright notice and this permission notice appear
in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""
_BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution.
"""
_BSD_ENDORSEMENT = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.
"""
_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
_ZLIB = """
This software is provided 'as-is', without any express or implied warranty. In no event will the
authors be held liable for any damages arising from the use of this software.
Permission is granted to anyone to use this software for any purpose, including commercial
applications, and to alter it and redistribute it freely, subject to the following restrictions:
1. The origin of this software must not be misrepresented; you must not claim that you wrote the
original software. If you use this software in a product, an acknowledgment in the product
documentation would be appreciated but is not required.
2. Altered source versions must be plainly marked as such, and must not be misrepresented as being
the original software.
3. This notice may not be removed or altered from any source distribution.
"""
# Version phrases for the long licences, whose full texts are stored in license_texts.
_EDITIONS = {
    "Apache-2.0": "Version 2.0, January 2004",
    "Artistic-1.0-Perl": "Artistic License",
    "CC0-1.0": "CC0 1.0 Universal",
    "GFDL-1.2": "Version 1.2, November 2002",
    "GFDL-1.3": "Version 1.3, 3 November 2008",
    "GPL-1.0": "Version 1, February 1989",
    "GPL-2.0": "Version 2, June 1991",
    "GPL-3.0": "Version 3, 29 June 2007",
    "LGPL-2.0": "Version 2, June 1991",
    "LGPL-2.1": "Version 2.1, February 1999",
    "LGPL-3.0": "Version 3, 29 June 2007",
    "MPL-1.1": "Mozilla Public License Version 1.1",
    "MPL-2.0": "Mozilla Public License Version 2.0",
}
_LONG_TEXTS = files(__package__) / "license_texts"
TEXTS = {
    "MIT": _MIT,
    "ISC": _ISC,
    "BSD-2-Clause": _BSD_CONDITIONS + _BSD_DISCLAIMER,
    "BSD-3-Clause": _BSD_CONDITIONS + _BSD_ENDORSEMENT + _BSD_DISCLAIMER,
    "Zlib": _ZLIB,
    **{
        spdx_id: (_LONG_TEXTS / f"{spdx_id}.txt").read_text("utf-8")
        for spdx_id in _EDITIONS
    },
}

# Standard source file headers for the long licences.
_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License
is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.
"""
_MOZILLA_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.
"""
_GNU_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the
{name} as published by the Free Software Foundation, either version {version} of the License, or
(at your option) any later version.
This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name}
for more details.
You should have received a copy of the {name} along with this program.
"""
_GNU_LICENSES = {
    "GPL-1.0": ("GNU General Public License", "1"),
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.0": ("GNU Library General Public License", "2"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}
HEADERS = {
    "Apache-2.0": _APACHE_HEADER,
    "MPL-2.0": _MOZILLA_HEADER,
    **{
        spdx_id: _GNU_HEADER.format(name=name, version=version)
        for spdx_id, (name, version) in _GNU_LICENSES.items()
    },
}
_HEADER_MARKS = {
    "Apache-2.0": ("Apache License, Version 2.0",),
    "MPL-2.0": ("Mozilla Public License, v. 2.0",),
    **{
        spdx_id: (name, f"version {version} of")
        for spdx_id, (name, version) in _GNU_LICENSES.items()
    },
}

# A notice is a prefix followed by a licence name. The second part of the prefix is included in the
# required phrase, so that merely mentioning the name does not match.
_NOTICE_PREFIXES = (
    ("Licensed", "under"),
    ("Released", "under"),
    ("Distributed", "under"),
    ("under the", "terms of"),
)
_CC_TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CC_VERSIONS = {"3.0": "Unported", "4.0": "International"}


def _names() -> list[tuple[str, str]]:
    names = [
        ("MIT", "the MIT License"),
        ("ISC", "the ISC License"),
        ("Zlib", "the zlib License"),
        ("BSD-2-Clause", "the BSD 2-Clause License"),
        ("BSD-3-Clause", "the BSD 3-Clause License"),
        ("Apache-2.0", "the Apache License, Version 2.0"),
        ("Apache-2.0", "the Apache 2.0 License"),
        ("MPL-1.1", "the Mozilla Public License 1.1"),
        ("MPL-2.0", "the Mozilla Public License 2.0"),
        ("GFDL-1.2", "the GNU Free Documentation License, Version 1.2"),
        ("GFDL-1.3", "the GNU Free Documentation License, Version 1.3"),
        ("CC0-1.0", "CC0 1.0"),
    ]
    for spdx_id, (name, version) in _GNU_LICENSES.items():
        names += [
            (spdx_id, f"the {name}, version {version}"),
            (spdx_id, f"the {spdx_id}"),
        ]
    cc_variants = product(_CC_TERMS.items(), _CC_VERSIONS.items())
    for (code, terms), (version, jurisdiction) in cc_variants:
        spdx_id = f"CC-{code}-{version}"
        names.append((spdx_id, f"CC {code} {version}"))
        names.append(
            (spdx_id, f"a Creative Commons {terms} {version} {jurisdiction} License")
        )
    return names


def _iter_common_templates() -> Iterator[Template]:
    for spdx_id, text in TEXTS.items():
        version_phrase = _EDITIONS.get(spdx_id)
        yield Template(
            spdx_id, "text", text, (version_phrase,) if version_phrase else ()
        )
    for spdx_id, text in HEADERS.items():
        yield Template(spdx_id, "header", text, _HEADER_MARKS[spdx_id])
    for (spdx_id, name), (opening, connector) in product(_names(), _NOTICE_PREFIXES):
        for alias in sorted({name, name.removeprefix("the ").removeprefix("a ")}):
            yield Template(
                spdx_id,
                "notice",
                f"{opening} {connector} {alias}.",
                (f"{connector} {alias}",),
            )
    for spdx_id in dict(_names()):
        tag = f"SPDX-License-Identifier: {spdx_id}"
        yield Template(spdx_id, "notice", tag, (tag,))
    yield Template("LicenseRef-All-Rights-Reserved", "notice", "All rights reserved.")


COMMON_TEMPLATES = tuple(_iter_common_templates())


def read_templates(directory: str) -> list[Template]:
    """Load full licence texts from the ``<identifier>.txt`` files in a local directory."""
    paths = sorted(Path(directory).glob("*.txt"))
    return [Template(path.stem, "text", path.read_text("utf-8")) for path in paths]
