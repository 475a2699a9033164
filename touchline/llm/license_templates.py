"""Default templates for licence scanning, as (SPDX identifier, text) pairs."""

from itertools import product
from pathlib import Path

# Full published texts of common long licences.
LICENSE_TEXTS_DIR = Path(__file__).with_name("license_texts")

# Phrases that precede the licence name in a one-line notice.
_NOTICE_PREFIXES = (
    "licensed under",
    "released under",
    "distributed under",
    "available under",
    "under the terms of",
)

# Licence names used in one-line notices, keyed by SPDX identifier.
_LICENSE_NAMES = {
    "AGPL-3.0": [
        "the GNU Affero General Public License, version 3",
        "the GNU Affero General Public License",
    ],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache License 2.0"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "CC-BY-4.0": [
        "CC BY 4.0",
        "a Creative Commons Attribution 4.0 International License",
    ],
    "CC-BY-NC-4.0": [
        "CC BY-NC 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
    ],
    "CC-BY-NC-ND-4.0": [
        "CC BY-NC-ND 4.0",
        "a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",
    ],
    "CC-BY-NC-SA-4.0": [
        "CC BY-NC-SA 4.0",
        "a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    ],
    "CC-BY-ND-4.0": [
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ],
    "CC-BY-SA-4.0": [
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ],
    "CC0-1.0": ["CC0 1.0"],
    "GPL-1.0-or-later": ["the GNU General Public License"],
    "GPL-2.0": ["the GNU General Public License, version 2"],
    "GPL-3.0": ["the GNU General Public License, version 3"],
    "ISC": ["the ISC License"],
    "LGPL-2.0-or-later": ["the GNU Lesser General Public License"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
    "MIT": ["the MIT License"],
    "MPL-2.0": [
        "the Mozilla Public License 2.0",
        "the Mozilla Public License, version 2.0",
    ],
}

# Published texts of short licences, and the standard file headers of long ones.
_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software.
"""
_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies.
"""
_BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution.
"""
_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.
"""
_APACHE = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
License. You may obtain a copy of the License at
"""
_GNU = """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} Public License
as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version.
"""
_MPL = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at
"""


def load_templates(folder: str | Path) -> list[tuple[str, str]]:
    """Load a template from each ``<identifier>.txt`` file in a local folder, to extend or replace the defaults."""
    return [
        (path.stem, path.read_text(encoding="utf-8"))
        for path in sorted(Path(folder).glob("*.txt"))
    ]


DEFAULT_TEMPLATES = (
    *load_templates(LICENSE_TEXTS_DIR),
    ("AGPL-3.0", _GNU.format(name="Affero General", version="3")),
    ("Apache-2.0", _APACHE),
    ("BSD-2-Clause", _BSD),
    ("BSD-3-Clause", _BSD + _BSD_THIRD_CLAUSE),
    ("GPL-2.0", _GNU.format(name="General", version="2")),
    ("GPL-3.0", _GNU.format(name="General", version="3")),
    ("ISC", _ISC),
    ("LGPL-2.0", _GNU.format(name="Library General", version="2")),
    ("LGPL-2.1", _GNU.format(name="Lesser General", version="2.1")),
    ("LGPL-3.0", _GNU.format(name="Lesser General", version="3")),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    ("MIT", _MIT),
    ("MPL-2.0", _MPL),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    *((spdx, f"SPDX-License-Identifier: {spdx}") for spdx in _LICENSE_NAMES),
    *(
        (spdx, " ".join(words))
        for spdx, names in _LICENSE_NAMES.items()
        for words in product(_NOTICE_PREFIXES, names)
    ),
)
