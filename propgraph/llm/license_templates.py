"""Reference texts and short notices for widely used public licenses."""

from typing import NamedTuple


class Template(NamedTuple):
    """A reference wording for a license. ``form`` is ``tag``, ``notice`` or ``text``.

    ``grant`` is an excerpt of ``wording`` that is often quoted on its own and is enough to identify the license.
    """

    license: str
    form: str
    wording: str
    grant: str = ""


# Maps each SPDX identifier to the license names used in one-line notices.
NAMES = {
    "MIT": ["the MIT License"],
    "ISC": ["the ISC License"],
    "Zlib": ["the zlib License"],
    "Unlicense": ["the Unlicense"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache 2.0 License"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0"],
    "EPL-2.0": ["the Eclipse Public License, version 2.0"],
    "GPL-2.0": ["the GNU General Public License, version 2"],
    "GPL-3.0": ["the GNU General Public License, version 3"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["the GNU Affero General Public License, version 3"],
    "GFDL-1.3": ["the GNU Free Documentation License, version 1.3"],
    "CC0-1.0": ["CC0 1.0"],
    "CC-BY-4.0": ["CC BY 4.0", "a Creative Commons Attribution 4.0"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "a Creative Commons Attribution-ShareAlike 4.0"],
    "CC-BY-ND-4.0": [
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0",
    ],
    "CC-BY-NC-4.0": [
        "CC BY-NC 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0",
    ],
    "CC-BY-NC-SA-4.0": [
        "CC BY-NC-SA 4.0",
        "a Creative Commons Attribution-NonCommercial-ShareAlike 4.0",
    ],
    "CC-BY-NC-ND-4.0": [
        "CC BY-NC-ND 4.0",
        "a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0",
    ],
}

NEGATIONS = frozenset(["no", "not", "never", "neither", "nor"])

# Words that distinguish licenses. As with version numbers, a confirmed match must not add, drop or replace any.
DECISIVE_WORDS = NEGATIONS | frozenset(
    """mit isc zlib unlicense bsd apache mozilla mpl eclipse epl general lesser library affero free gpl lgpl agpl gfdl
    cc sa nd nc attribution sharealike noderivatives noncommercial""".split()
)

_BSD_CONDITIONS = """
    Redistribution and use in source and binary forms, with or without modification, are permitted provided that
    the following conditions are met: 1. Redistributions of source code must retain the above copyright notice,
    this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the
    above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
    materials provided with the distribution."""

_BSD_ENDORSEMENT = """
    3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
    products derived from this software without specific prior written permission."""

_BSD_DISCLAIMER = """
    This software is provided by the copyright holders and contributors "as is" and any express or implied
    warranties, including, but not limited to, the implied warranties of merchantability and fitness for a
    particular purpose are disclaimed."""

_GNU_HEADER = """
    This {work} is free software: you can redistribute it and/or modify it under the terms of the {name} as
    published by the Free Software Foundation, either version {version} of the License, or (at your option) any
    later version."""

# The grant paragraphs of commonly quoted licenses, or of the standard file header for the other licenses.
GRANTS = {
    "MIT": """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of
        the Software, and to permit persons to whom the Software is furnished to do so, subject to the following
        conditions: The above copyright notice and this permission notice shall be included in all copies or
        substantial portions of the Software.""",
    "ISC": """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "Zlib": """
        Permission is granted to anyone to use this software for any purpose, including commercial applications,
        and to alter it and redistribute it freely, subject to the following restrictions: 1. The origin of this
        software must not be misrepresented; you must not claim that you wrote the original software.""",
    "Unlicense": """
        This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
        publish, use, compile, sell, or distribute this software, either in source code form or as a compiled
        binary, for any purpose, commercial or non-commercial, and by any means.""",
    "BSD-2-Clause": _BSD_CONDITIONS + _BSD_DISCLAIMER,
    "BSD-3-Clause": _BSD_CONDITIONS + _BSD_ENDORSEMENT + _BSD_DISCLAIMER,
    "Apache-2.0": """
        Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at""",
    "MPL-2.0": """
        This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
        was not distributed with this file, You can obtain one at""",
    "GPL-2.0": _GNU_HEADER.format(
        work="program", name="GNU General Public License", version="2"
    ),
    "GPL-3.0": _GNU_HEADER.format(
        work="program", name="GNU General Public License", version="3"
    ),
    "LGPL-2.1": _GNU_HEADER.format(
        work="library", name="GNU Lesser General Public License", version="2.1"
    ),
    "LGPL-3.0": _GNU_HEADER.format(
        work="program", name="GNU Lesser General Public License", version="3"
    ),
    "AGPL-3.0": _GNU_HEADER.format(
        work="program", name="GNU Affero General Public License", version="3"
    ),
}

_MIT_DISCLAIMER = """
    The Software is provided "as is", without warranty of any kind, express or implied, including but not limited
    to the warranties of merchantability, fitness for a particular purpose and noninfringement. In no event shall
    the {who} be liable for any claim, damages or other liability, whether in an action of contract, tort or
    otherwise, arising from, out of or in connection with the Software or the use or other dealings in the
    Software."""

_BSD_LIABILITY = """
    In no event shall the copyright holder or contributors be liable for any direct, indirect, incidental, special,
    exemplary, or consequential damages (including, but not limited to, procurement of substitute goods or
    services; loss of use, data, or profits; or business interruption) however caused and on any theory of
    liability, whether in contract, strict liability, or tort (including negligence or otherwise) arising in any
    way out of the use of this software, even if advised of the possibility of such damage."""

_GNU_DISCLAIMER = """
    This {work} is distributed in the hope that it will be useful, but without any warranty; without even the
    implied warranty of merchantability or fitness for a particular purpose. See the {name} for more details.
    You should have received a copy of the {name} along with this {work}. If not, see
    https://www.gnu.org/licenses."""

_DEDICATION = """
    In jurisdictions that recognize copyright laws, the author or authors of this software dedicate any and all
    copyright interest in the software to the public domain. We make this dedication for the benefit of the public
    at large and to the detriment of our heirs and successors. We intend this dedication to be an overt act of
    relinquishment in perpetuity of all present and future rights to this software under copyright law."""

_BEFORE_GRANT = {
    "Zlib": """
        This software is provided 'as-is', without any express or implied warranty. In no event will the authors be
        held liable for any damages arising from the use of this software.""",
}

_AFTER_GRANT = {
    "MIT": _MIT_DISCLAIMER.format(who="authors or copyright holders"),
    "ISC": """
        The software is provided "as is" and the author disclaims all warranties with regard to this software
        including all implied warranties of merchantability and fitness. In no event shall the author be liable for
        any special, direct, indirect, or consequential damages or any damages whatsoever resulting from loss of
        use, data or profits, whether in an action of contract, negligence or other tortious action, arising out of
        or in connection with the use or performance of this software.""",
    "Zlib": """
        If you use this software in a product, an acknowledgment in the product documentation would be appreciated
        but is not required. 2. Altered source versions must be plainly marked as such, and must not be
        misrepresented as being the original software. 3. This notice may not be removed or altered from any source
        distribution.""",
    "Unlicense": _DEDICATION
    + _MIT_DISCLAIMER.format(who="authors")
    + " For more information, please refer to https://unlicense.org",
    "BSD-2-Clause": _BSD_LIABILITY,
    "BSD-3-Clause": _BSD_LIABILITY,
    "Apache-2.0": """
        http://www.apache.org/licenses/LICENSE-2.0
        Unless required by applicable law or agreed to in writing, software distributed under the License is
        distributed on an "as is" basis, without warranties or conditions of any kind, either express or implied.
        See the License for the specific language governing permissions and limitations under the License.""",
    "MPL-2.0": " https://mozilla.org/MPL/2.0.",
    "GPL-2.0": _GNU_DISCLAIMER.format(
        work="program", name="GNU General Public License"
    ),
    "GPL-3.0": _GNU_DISCLAIMER.format(
        work="program", name="GNU General Public License"
    ),
    "LGPL-2.1": _GNU_DISCLAIMER.format(
        work="library", name="GNU Lesser General Public License"
    ),
    "LGPL-3.0": _GNU_DISCLAIMER.format(
        work="program", name="GNU Lesser General Public License"
    ),
    "AGPL-3.0": _GNU_DISCLAIMER.format(
        work="program", name="GNU Affero General Public License"
    ),
}

TEXTS = {
    spdx: _BEFORE_GRANT.get(spdx, "") + grant + _AFTER_GRANT[spdx]
    for spdx, grant in GRANTS.items()
}

TEMPLATES = (
    Template("All-Rights-Reserved", "notice", "All rights reserved"),
    *(Template(spdx, "tag", f"SPDX-License-Identifier: {spdx}") for spdx in NAMES),
    *(
        Template(spdx, "notice", f"Licensed under {name}")
        for spdx, names in NAMES.items()
        for name in names
    ),
    *(Template(spdx, "text", wording, GRANTS[spdx]) for spdx, wording in TEXTS.items()),
)
