"""Templates for common license notices, by SPDX identifier."""

from __future__ import annotations

from dataclasses import dataclass

# Placeholder license id for a template that is followed by an SPDX expression.
LICENSE_LIST_PLACEHOLDER = "(the licenses named next)"


@dataclass(frozen=True)
class LicenseTemplate:
    """The reference text of a license notice. A license may have several templates."""

    license_id: str
    text: str


# License names as they appear after phrases such as "licensed under".
_LICENSE_NAMES = {
    "MIT": ["the MIT License"],
    "Apache-2.0": ["the Apache License, Version 2.0"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "ISC": ["the ISC License"],
    "MPL-2.0": ["the Mozilla Public License, Version 2.0"],
    "GPL-2.0": ["the GNU General Public License, version 2"],
    "GPL-3.0": ["the GNU General Public License, version 3"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["the GNU Affero General Public License, version 3"],
    "CC0-1.0": ["CC0 1.0"],
}

# Maps the short name of each Creative Commons license to its long name.
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_LICENSE_NAMES |= {
    f"CC-{short}-4.0": [
        f"CC {short} 4.0",
        f"a Creative Commons {long} 4.0 International License",
    ]
    for short, long in _CREATIVE_COMMONS.items()
}

# License grants that files typically quote in full.
_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose
with or without fee is hereby granted, provided that the above copyright notice and this permission
notice appear in all copies."""

_BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: 1. Redistributions of source code must
retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution."""

_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""

_GPL_GRANT = """This program is free software: you can redistribute it and/or modify it under the
terms of the GNU General Public License as published by the Free Software Foundation, either version
{} of the License, or (at your option) any later version."""

_MPL_NOTICE = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
_UNLICENSE_GRANT = (
    "This is free and unencumbered software released into the public domain."
)

BUILT_IN_TEMPLATES = (
    *(
        LicenseTemplate(license_id, f"under {name}")
        for license_id, names in _LICENSE_NAMES.items()
        for name in names
    ),
    LicenseTemplate(LICENSE_LIST_PLACEHOLDER, "SPDX-License-Identifier:"),
    LicenseTemplate("MIT", _MIT_GRANT),
    LicenseTemplate("ISC", _ISC_GRANT),
    LicenseTemplate("BSD-2-Clause", _BSD_GRANT),
    LicenseTemplate("BSD-3-Clause", f"{_BSD_GRANT} {_BSD_THIRD_CLAUSE}"),
    LicenseTemplate("GPL-2.0", _GPL_GRANT.format(2)),
    LicenseTemplate("GPL-3.0", _GPL_GRANT.format(3)),
    LicenseTemplate("MPL-2.0", _MPL_NOTICE),
    LicenseTemplate("Unlicense", _UNLICENSE_GRANT),
    LicenseTemplate("LicenseRef-All-Rights-Reserved", "All rights reserved."),
)
