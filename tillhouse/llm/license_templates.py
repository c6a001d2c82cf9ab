"""Reference texts and standard notices for common licences, keyed by SPDX identifier.

Long licences are represented by their title and notice, both of which appear in the full text.
"""

_WARRANTY_DISCLAIMER = (
    "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS AS IS AND ANY EXPRESS OR IMPLIED WARRANTIES, "
    "INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE "
    "DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, "
    "INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF "
    "SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY "
    "THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING "
    "IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)
_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright "
    "notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)
_NO_ENDORSEMENT = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission."
)
_MIT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the Software), to deal in the Software without restriction, including without limitation the "
    "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
    "permit persons to whom the Software is furnished to do so, subject to the following conditions: The above "
    "copyright notice and this permission notice shall be included in all copies or substantial portions of the "
    "Software. THE SOFTWARE IS PROVIDED AS IS, WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT "
    "LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT "
    "SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION "
    "OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER "
    "DEALINGS IN THE SOFTWARE."
)
_ISC = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
    "granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE "
    "IS PROVIDED AS IS AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED "
    "WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, "
    "INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER "
    "IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR "
    "PERFORMANCE OF THIS SOFTWARE."
)
_APACHE = (
    "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with "
    "the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required "
    "by applicable law or agreed to in writing, software distributed under the License is distributed on an AS IS "
    "BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific "
    "language governing permissions and limitations under the License."
)
_MOZILLA = (
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
    "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."
)
_UNLICENSE = (
    "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, "
    "use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any "
    "purpose, commercial or non-commercial, and by any means."
)
_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}


def _gnu_notices(short_name: str, name: str, version: str) -> list[str]:
    return [
        f"This program is free software: you can redistribute it and/or modify it under the terms of the {name} as "
        f"published by the Free Software Foundation, either version {version} of the License, or (at your option) any "
        "later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; "
        f"without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for "
        f"more details. You should have received a copy of the {name} along with this program.",
        f"{name}, version {version}",
        f"Licensed under the {name}, version {version}.",
        f"Licensed under the {short_name} {version}.",
    ]


def _creative_commons_notices(terms: str) -> list[str]:
    full_name = "-".join(_CREATIVE_COMMONS_TERMS[term] for term in terms.split("-"))
    return [
        f"This work is licensed under a Creative Commons {full_name} 4.0 International License.",
        f"Licensed under CC {terms} 4.0.",
    ]


def _short_notices(name: str) -> list[str]:
    return [name, f"Licensed under the {name}.", f"Released under the {name}."]


_LICENSE_TEXTS = {
    "AGPL-3.0": _gnu_notices("AGPL", "GNU Affero General Public License", "3"),
    "Apache-2.0": [_APACHE, *_short_notices("Apache License, Version 2.0")],
    "BSD-2-Clause": [
        f"{_BSD} {_WARRANTY_DISCLAIMER}",
        *_short_notices("BSD 2-Clause License"),
    ],
    "BSD-3-Clause": [
        f"{_BSD} {_NO_ENDORSEMENT} {_WARRANTY_DISCLAIMER}",
        *_short_notices("BSD 3-Clause License"),
    ],
    **{
        f"CC-{terms}-4.0": _creative_commons_notices(terms)
        for terms in "BY BY-NC BY-NC-ND BY-NC-SA BY-ND BY-SA".split()
    },
    "CC0-1.0": [
        "Creative Commons CC0 1.0 Universal Public Domain Dedication",
        *_short_notices("CC0 1.0 Universal"),
    ],
    "GFDL-1.3": _short_notices("GNU Free Documentation License, Version 1.3"),
    "GPL-2.0": _gnu_notices("GPL", "GNU General Public License", "2"),
    "GPL-3.0": _gnu_notices("GPL", "GNU General Public License", "3"),
    "ISC": [_ISC, *_short_notices("ISC License")],
    "LGPL-2.0": _gnu_notices("LGPL", "GNU Library General Public License", "2"),
    "LGPL-2.1": _gnu_notices("LGPL", "GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": _gnu_notices("LGPL", "GNU Lesser General Public License", "3"),
    "MIT": [_MIT, *_short_notices("MIT License")],
    "MPL-1.1": _short_notices("Mozilla Public License, Version 1.1"),
    "MPL-2.0": [_MOZILLA, *_short_notices("Mozilla Public License, Version 2.0")],
    "Unlicense": [
        _UNLICENSE,
        "This is free and unencumbered software released into the public domain.",
    ],
}

TEMPLATES = {
    name: [*texts, f"SPDX-License-Identifier: {name}"]
    for name, texts in _LICENSE_TEXTS.items()
}
TEMPLATES["LicenseRef-All-Rights-Reserved"] = ["All rights reserved."]
