"""Text templates for well-known licenses and their notices, keyed by SPDX identifier."""

import itertools

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice
and this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS
PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT
HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC_OPENING = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE
IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED
WARRANTIES OF MERCHANTABILITY AND FITNESS."""

ISC = f"""{ISC_OPENING} IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL
DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

BSD_TWO_CLAUSES = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the
above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
materials provided with the distribution."""

BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY
OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

BSD_THREE_CLAUSES = f"{BSD_TWO_CLAUSES} {BSD_THIRD_CLAUSE}"
BSD_TWO = f"{BSD_TWO_CLAUSES} {BSD_DISCLAIMER}"
BSD_THREE = f"{BSD_THREE_CLAUSES} {BSD_DISCLAIMER}"

APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS"
BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the {name} as
published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the
implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details."""

MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

UNLICENSE_OPENING = """This is free and unencumbered software released into the public domain. Anyone is free to copy,
modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary,
for any purpose, commercial or non-commercial, and by any means."""

UNLICENSE = f"""{UNLICENSE_OPENING} In jurisdictions that recognize copyright laws, the author or authors of this
software dedicate any and all copyright interest in the software to the public domain. We make this dedication for the
benefit of the public at large and to the detriment of our heirs and successors. We intend this dedication to be an
overt act of relinquishment in perpetuity of all present and future rights to this software under copyright law. THE
SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS BE
LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE. For more information, please refer
to https://unlicense.org/"""

# These licenses are identified by their opening: it is often quoted alone, and other licenses share much of the rest.
OPENINGS = {
    ISC: ISC_OPENING,
    BSD_TWO: BSD_TWO_CLAUSES,
    BSD_THREE: BSD_THREE_CLAUSES,
    UNLICENSE: UNLICENSE_OPENING,
}

GNU_LICENSES = {
    "GPL-1.0": ("GNU General Public License", "1"),
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.0": ("GNU Library General Public License", "2"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}
# Other licenses and versions have near-identical headers, so a match's space-joined words must also match this regex.
KEY_PHRASES = {
    APACHE_HEADER: "Apache License Version 2.0|licenses LICENSE 2.0",
    MOZILLA_HEADER: "Mozilla Public License v 2.0|MPL 2.0",
    **{
        GNU_HEADER.format(
            name=name, version=version
        ): rf"^(?=.*{name}).*version {version}\b"
        for name, version in GNU_LICENSES.values()
    },
}
CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
CC_LICENSES = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")


def _gnu_templates() -> dict[str, list[str]]:
    return {
        license_id: [
            GNU_HEADER.format(name=name, version=version),
            f"{name}, version {version}",
            f"{name} v{version}",
        ]
        for license_id, (name, version) in GNU_LICENSES.items()
    }


def _cc_templates() -> dict[str, list[str]]:
    return {
        f"CC-{terms}-{version}": [
            f"under CC {terms} {version}",
            f"Creative Commons {'-'.join(CC_TERMS[term] for term in terms.split('-'))} {version}",
            f"creativecommons.org/licenses/{terms}/{version}",
        ]
        for terms, version in itertools.product(CC_LICENSES, ("3.0", "4.0"))
    }


def standard_templates() -> dict[str, list[str]]:
    """Return the built-in templates for each license: its full text or header, short notices, and SPDX tag."""
    templates = {
        "MIT": [MIT, "the MIT License"],
        "ISC": [ISC, "the ISC License"],
        "BSD-2-Clause": [BSD_TWO, "BSD 2-Clause License"],
        "BSD-3-Clause": [BSD_THREE, "BSD 3-Clause License"],
        "Apache-2.0": [
            APACHE_HEADER,
            "Apache License, Version 2.0",
            "Apache License 2.0",
        ],
        "MPL-1.1": ["Mozilla Public License Version 1.1"],
        "MPL-2.0": [
            MOZILLA_HEADER,
            "Mozilla Public License 2.0",
            "Mozilla Public License Version 2.0",
        ],
        "Unlicense": [UNLICENSE],
        "CC0-1.0": ["CC0 1.0 Universal", "creativecommons.org/publicdomain/zero/1.0"],
        **_gnu_templates(),
        **_cc_templates(),
    }
    with_spdx_tags = {
        license_id: [*texts, f"SPDX-License-Identifier: {license_id}"]
        for license_id, texts in templates.items()
    }
    return {**with_spdx_tags, "LicenseRef-All-Rights-Reserved": ["All rights reserved"]}
