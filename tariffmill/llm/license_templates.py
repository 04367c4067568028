"""Text templates for common public licenses and their standard notices, by SPDX identifier."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A reference text for a license. One license may have several templates."""

    license: str
    text: str


# Identifier reported for a bare "all rights reserved" notice, which grants no permissions.
ALL_RIGHTS_RESERVED_ID = "LicenseRef-All-Rights-Reserved"

# Creative Commons conditions, their combinations, and each version's jurisdiction and wording.
CC_CONDITIONS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
CC_VARIANTS = ("BY", "BY-NC", "BY-NC-ND", "BY-NC-SA", "BY-ND", "BY-SA")
CC_VERSIONS = {
    "3.0": ("Unported", CC_CONDITIONS | {"ND": "NoDerivs"}),
    "4.0": ("International", CC_CONDITIONS),
}

# The name, version and date of each GNU license.
GNU = {
    "AGPL-3.0": ("GNU Affero General Public License", "3", "19 November 2007"),
    "GPL-1.0": ("GNU General Public License", "1", "February 1989"),
    "GPL-2.0": ("GNU General Public License", "2", "June 1991"),
    "GPL-3.0": ("GNU General Public License", "3", "29 June 2007"),
    "LGPL-2.0": ("GNU Library General Public License", "2", "June 1991"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1", "February 1999"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3", "29 June 2007"),
}

# License names as they appear in one-line notices.
LICENSE_NAMES = {
    "Apache-2.0": ("the Apache License, Version 2.0", "the Apache 2.0 License"),
    "BSD-2-Clause": ("the BSD 2-Clause License",),
    "BSD-3-Clause": ("the BSD 3-Clause License",),
    "CC0-1.0": ("CC0 1.0 Universal",),
    "ISC": ("the ISC License",),
    "MIT": ("the MIT License",),
    "MPL-2.0": ("the Mozilla Public License, version 2.0",),
    **{
        spdx_id: (f"the {name}, version {version}",)
        for spdx_id, (name, version, _) in GNU.items()
    },
    **{
        f"CC-{variant}-{version}": (
            f"CC {variant} {version}",
            f"a Creative Commons {'-'.join(map(conditions.get, variant.split('-')))} {version} {jurisdiction}"
            " License",
        )
        for variant in CC_VARIANTS
        for version, (jurisdiction, conditions) in CC_VERSIONS.items()
    },
}
# Phrases that precede the license name in one-line notices.
NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "This work is licensed under",
)

APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.
"""
GNU_HEADER = """
This {work} is free software: you can redistribute it and/or modify it under the terms of the
{name} as published by the Free Software Foundation, either version {version} of the
License, or (at your option) any later version.
"""
MPL_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""
MIT_GRANT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:
"""
MIT_CONDITIONS = """
The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
ISC_GRANT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted, provided that the above copyright notice and this permission notice appear in all
copies.
"""
BSD_TWO_CLAUSES = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution.
"""
BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission.
"""
BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF
THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

# Title lines used to identify the full text of long licenses.
LICENSE_TITLES = {
    "Apache-2.0": "Apache License Version 2.0, January 2004",
    "CC0-1.0": "Creative Commons Legal Code CC0 1.0 Universal",
    "GFDL-1.2": "GNU Free Documentation License Version 1.2, November 2002",
    "GFDL-1.3": "GNU Free Documentation License Version 1.3, 3 November 2008",
    "MPL-1.1": "Mozilla Public License Version 1.1 1. Definitions",
    "MPL-2.0": "Mozilla Public License Version 2.0 1. Definitions",
    **{
        spdx_id: f"{name} Version {version}, {date}"
        for spdx_id, (name, version, date) in GNU.items()
    },
}

TEMPLATES = (
    *(LicenseTemplate(spdx_id, title) for spdx_id, title in LICENSE_TITLES.items()),
    *(
        LicenseTemplate(
            spdx_id, GNU_HEADER.format(work=work, name=name, version=version)
        )
        for spdx_id, (name, version, _) in GNU.items()
        for work in ("program", "library")
    ),
    *(
        LicenseTemplate(spdx_id, f"SPDX-License-Identifier: {spdx_id}{suffix}")
        for spdx_id in (*LICENSE_NAMES, "Unlicense")
        for suffix in (("", "-only", "-or-later") if spdx_id in GNU else ("",))
    ),
    LicenseTemplate("Apache-2.0", APACHE_HEADER),
    LicenseTemplate("BSD-2-Clause", BSD_TWO_CLAUSES + BSD_DISCLAIMER),
    LicenseTemplate(
        "BSD-3-Clause", BSD_TWO_CLAUSES + BSD_THIRD_CLAUSE + BSD_DISCLAIMER
    ),
    LicenseTemplate("ISC", ISC_GRANT),
    LicenseTemplate(ALL_RIGHTS_RESERVED_ID, "All rights reserved."),
    LicenseTemplate("MIT", MIT_GRANT),
    LicenseTemplate("MIT", MIT_GRANT + MIT_CONDITIONS),
    LicenseTemplate("MPL-2.0", MPL_HEADER),
    LicenseTemplate(
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    *(
        LicenseTemplate(spdx_id, f"{prefix} {name}.")
        for spdx_id, names in LICENSE_NAMES.items()
        for name in names
        for prefix in NOTICE_PREFIXES
    ),
)
