"""Text templates for detecting common licences."""

_GNU_GRANT = (
    "This {work} is free software: you can redistribute it and/or modify it under the terms of the "
    "{name} as published by the Free Software Foundation, either version {version} of the License, "
    "or (at your option) any later version."
)

_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: 1. Redistributions of source code "
    "must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution. "
)
_BSD_ENDORSEMENT = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to "
    "endorse or promote products derived from this software without specific prior written "
    "permission. "
)
_BSD_DISCLAIMER = (
    'This software is provided by the copyright holders and contributors "as is" and any express '
    "or implied warranties, including, but not limited to, the implied warranties of "
    "merchantability and fitness for a particular purpose are disclaimed. In no event shall the "
    "copyright holder or contributors be liable for any direct, indirect, incidental, special, "
    "exemplary, or consequential damages (including, but not limited to, procurement of substitute "
    "goods or services; loss of use, data, or profits; or business interruption) however caused "
    "and on any theory of liability, whether in contract, strict liability, or tort (including "
    "negligence or otherwise) arising in any way out of the use of this software, even if advised "
    "of the possibility of such damage."
)

_NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "This work is licensed under",
    "This file is distributed under the terms of",
    "This software is released under the terms of",
)

# Creative Commons licence elements, keyed by abbreviation.
_CC_ELEMENTS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}


def _build_notices(name: str) -> list[str]:
    return [f"{prefix} {name}" for prefix in _NOTICE_PREFIXES]


def _build_gnu_templates(
    name: str, version: str, release_date: str, work_type: str = "program"
) -> list[str]:
    return [
        f"{name} Version {version}, {release_date}",
        _GNU_GRANT.format(work=work_type, name=name, version=version),
        *_build_notices(f"the {name}, version {version}"),
    ]


def _build_creative_commons_templates(code: str) -> list[str]:
    elements = "-".join(_CC_ELEMENTS[element] for element in code.split("-"))
    name = f"Creative Commons {elements} 4.0 International"
    return [
        f"{name} Public License",
        *_build_notices(f"a {name} License"),
        *_build_notices(f"CC {code} 4.0"),
    ]


# "All rights reserved" grants no permissions, so it applies only if a file names no other licence.
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Titles, headers and notices for each licence, keyed by SPDX identifier.
_LICENSE_TEXTS = {
    "AGPL-3.0": _build_gnu_templates(
        "GNU Affero General Public License", "3", "19 November 2007"
    ),
    "Apache-2.0": [
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at",
        *_build_notices("the Apache License, Version 2.0"),
    ],
    "BSD-2-Clause": [
        _BSD_CONDITIONS + _BSD_DISCLAIMER,
        *_build_notices("the BSD 2-Clause License"),
    ],
    "BSD-3-Clause": [
        _BSD_CONDITIONS + _BSD_ENDORSEMENT + _BSD_DISCLAIMER,
        *_build_notices("the BSD 3-Clause License"),
    ],
    **{
        f"CC-{code}-4.0": _build_creative_commons_templates(code)
        for code in ("BY", "BY-NC", "BY-NC-ND", "BY-NC-SA", "BY-ND", "BY-SA")
    },
    "CC0-1.0": ["CC0 1.0 Universal", *_build_notices("CC0 1.0")],
    "GPL-2.0": _build_gnu_templates("GNU General Public License", "2", "June 1991"),
    "GPL-3.0": _build_gnu_templates("GNU General Public License", "3", "29 June 2007"),
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
        *_build_notices("the ISC License"),
    ],
    "LGPL-2.1": _build_gnu_templates(
        "GNU Lesser General Public License", "2.1", "February 1999", "library"
    ),
    "LGPL-3.0": _build_gnu_templates(
        "GNU Lesser General Public License", "3", "29 June 2007", "library"
    ),
    "MIT": [
        "MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions:",
        *_build_notices("the MIT License"),
    ],
    "MPL-2.0": [
        "Mozilla Public License Version 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file, You can obtain one at "
        "https://mozilla.org/MPL/2.0/.",
        *_build_notices("the Mozilla Public License, version 2.0"),
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain."
    ],
}

TEMPLATES = {
    **{
        name: [f"SPDX-License-Identifier: {name}", *texts]
        for name, texts in _LICENSE_TEXTS.items()
    },
    ALL_RIGHTS_RESERVED: ["All rights reserved.", "Copyright (c) All rights reserved."],
}

# Case-insensitive keywords that mark a passage as a candidate notice. Every template contains one.
LICENSE_KEYWORDS = (
    "licen",
    "copyright",
    "rights reserved",
    "permission",
    "redistribut",
    "public domain",
    "cc by",
    "cc-by",
    "cc0 1.0",
)
