"""Texts of common open licences and licence notices, by SPDX identifier.

Long texts lie in the folder ``spdx``, one file each. Licences are copied with and
without their headings, appendices and list numbers, so each such form is listed.
GNU licence texts have the identifier that ends in "-only"; "-or-later" is said by
notices. There is no text here for AGPL, EPL, OFL, or the Creative Commons licences
with NonCommercial or NoDerivatives; of these, AGPL and Creative Commons are known by
their notices.
"""

from __future__ import annotations

import re
from importlib.resources import files

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE."""

ISC = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM
LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR
OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""

BSD_2_CLAUSE = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation
and/or other materials provided with the distribution.

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND
ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED
WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR
ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES
(INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON
ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT
(INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS
SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

BSD_3_CLAUSE = BSD_2_CLAUSE.replace("\n\nTHIS SOFTWARE IS", """

3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without
specific prior written permission.

THIS SOFTWARE IS""")

ZERO_BSD = ISC.replace(""", provided that the above
copyright notice and this permission notice appear in all copies.""", ".")

ZLIB = """This software is provided 'as-is', without any express or implied
warranty. In no event will the authors be held liable for any damages
arising from the use of this software.

Permission is granted to anyone to use this software for any purpose,
including commercial applications, and to alter it and redistribute it
freely, subject to the following restrictions:

1. The origin of this software must not be misrepresented; you must not
claim that you wrote the original software. If you use this software
in a product, an acknowledgment in the product documentation would be
appreciated but is not required.

2. Altered source versions must be plainly marked as such, and must not be
misrepresented as being the original software.

3. This notice may not be removed or altered from any source distribution."""

#: Short texts and the headings they usually have.
SHORT_TEXTS = {
    "MIT": (MIT, ["MIT", "MIT License", "The MIT License", "MIT License (MIT)", "The MIT License (MIT)", "Expat License"]),
    "ISC": (ISC, ["ISC", "ISC License", "The ISC License", "ISC License (ISC)", "The ISC License (ISC)"]),
    "0BSD": (ZERO_BSD, ["BSD Zero Clause License", "Zero-Clause BSD", "0BSD"]),
    "Zlib": (ZLIB, ["zlib License", "The zlib License", "The zlib/libpng License"]),
    "BSD-2-Clause": (BSD_2_CLAUSE, ["BSD 2-Clause License", "The BSD 2-Clause License", "The 2-Clause BSD License", "Simplified BSD License", "BSD License", "The BSD License"]),
    "BSD-3-Clause": (BSD_3_CLAUSE, ["BSD 3-Clause License", "The BSD 3-Clause License", "The 3-Clause BSD License", "New BSD License", "BSD License", "The BSD License"]),
}
#: Other wordings of the short texts.
WORDINGS = {
    "ISC": [("and/or", "and")],
    "BSD-2-Clause": [("HOLDER OR", "HOLDERS OR")],
    "BSD-3-Clause": [("HOLDER OR", "HOLDERS OR"), ("name of the copyright holder", "name of the author"), ("name of the copyright holder nor the names of its", "names of the copyright holders nor the names of the")],
}
LONG_TEXTS = [
    "Apache-2.0", "Artistic-1.0-Perl", "BSL-1.0", "CC-BY-3.0", "CC-BY-4.0", "CC-BY-SA-3.0", "CC-BY-SA-4.0", "CC0-1.0",
    "GFDL-1.2-only", "GFDL-1.3-only", "GPL-1.0-only", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.0-only", "LGPL-2.1-only",
    "LGPL-3.0-only", "MPL-1.1", "MPL-2.0", "Unlicense",
]
#: Where a long text may begin, its heading left out, and where it may end, its appendix left out.
BEGINNINGS = r"TERMS AND CONDITIONS FOR USE, REPRO|Creative Commons Attribution\S*\s4.0 International Public\s+License\s+By|License\s+THE WORK \(AS|CC0 1.0 Universal|Permission is hereby granted"
ENDINGS = r"END OF TERMS AND CONDITIONS|APPENDIX: How to apply|Copyright \[yyyy\]|(?:Appendix: )?How to Apply These Terms|ADDENDUM: How to use|Exhibit [AB] - |={9,}\s+Creative Commons is not a party|Creative Commons Notice|Creative Commons may be contacted|For more information, please"
#: Addresses of the Free Software Foundation in copies of its licences.
FSF_ADDRESS = r"51 Franklin St\w*, Fifth Floor, Boston,? MA\s+02110-1301\s+USA"
FSF_ADDRESSES = ["51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA", "59 Temple Place, Suite 330, Boston, MA 02111-1307 USA", "675 Mass Ave, Cambridge, MA 02139, USA", "https://fsf.org/"]


def short_texts() -> list[tuple[str, str]]:
    """Short licences in each wording, with and without list numbers and headings."""
    out = []
    for name, (text, headings) in SHORT_TEXTS.items():
        for old, new in [("", ""), *WORDINGS.get(name, [])]:
            worded = text.replace(old, new) if old else text
            for body in {worded: 0, re.sub(r"(?m)^\d\. ", "", worded): 0}:
                out += [(name, body), *((name, f"{heading}\n\n{body}") for heading in headings)]
    return out


def long_texts() -> list[tuple[str, str]]:
    """Long licences, with and without headings and appendices, and with each address."""
    out = []
    for name in LONG_TEXTS:
        text = files(__package__).joinpath("spdx", f"{name}.txt").read_text(encoding="utf-8")
        texts = [text]
        if re.search(FSF_ADDRESS, text):
            texts += [re.sub(FSF_ADDRESS, address, text) for address in FSF_ADDRESSES]
            texts += [t.replace("GNU Lesser", "GNU Library") for t in texts if name == "GPL-2.0-only"]
        if name in ("CC-BY-3.0", "CC-BY-SA-3.0"):
            texts.append("Creative Commons Legal Code\n\n" + text)
        for t in texts:
            starts = [0, *(m.start() for m in re.finditer(BEGINNINGS, t))]
            stops = [len(t), *(m.start() for m in re.finditer(ENDINGS, t))]
            out += [(name, t[a:b]) for a in starts for b in stops if b - a > len(t) // 2]
    return out


def gnu_notices() -> list[tuple[str, str]]:
    """What a file under a GNU licence says, for each version."""
    out = []
    versions = {"General": ("GPL", ["1", "2", "3"]), "Library General": ("LGPL", ["2"]), "Lesser General": ("LGPL", ["2", "2.1", "3"]), "Affero General": ("AGPL", ["3"])}
    for kind, (short, numbers) in versions.items():
        for n in numbers:
            name = f"{short}-{n if '.' in n else n + '.0'}"
            for what in ("program", "library", "software", "file"):
                terms = f"This {what} is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} Public License"
                out += [
                    (f"{name}-or-later", f"{terms} as published by the Free Software Foundation, either version {n} of the License, or (at your option) any later version."),
                    (f"{name}-only", f"{terms} as published by the Free Software Foundation, version {n} of the License."),
                    (f"{name}-only", f"{terms} version {n} as published by the Free Software Foundation."),
                ]
            out.append((f"{name}-only", f"This work is licensed under the GNU {kind} Public License, version {n}."))
    return out


def creative_commons_notices() -> list[tuple[str, str]]:
    """What a work under a Creative Commons licence says, for each licence."""
    kinds = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
    out = []
    for short, kind in kinds.items():
        for version, scope in (("3.0", "Unported"), ("4.0", "International")):
            name = f"CC-{short}-{version}"
            page = f"http://creativecommons.org/licenses/{short.lower()}/{version}/"
            out += [(name, f"Licensed under CC {short} {version}."), (name, f"This work is licensed under CC {short} {version}.")]
            for article in ("a", "the"):
                notice = f"This work is licensed under {article} Creative Commons {kind} {version} {scope} License."
                view = f"{notice} To view a copy of this license, visit {page}"
                out += [(name, notice), (name, view), (name, f"{view} or send a letter to Creative Commons, PO Box 1866, Mountain View, CA 94042, USA.")]
    return out


APACHE_NOTICE = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at"""
MPL_NOTICE = """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at http://mozilla.org/MPL/2.0/."""

NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", APACHE_NOTICE.split("\n")[0]),
    ("Apache-2.0", APACHE_NOTICE),
    ("Apache-2.0", APACHE_NOTICE + " http://www.apache.org/licenses/LICENSE-2.0"),
    ("MPL-2.0", MPL_NOTICE),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    *gnu_notices(),
    *creative_commons_notices(),
]
TEXTS = [*short_texts(), *long_texts()]
TAGS = [(name, f"SPDX-License-Identifier: {name}") for name in sorted({name for name, _ in [*TEXTS, *NOTICES]})]
KNOWN_LICENSES = [*TEXTS, *NOTICES, *TAGS]
