"""Licence catalogue used to train the licence classifier and confirm its predictions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass


@dataclass(frozen=True)
class LicenceFamily:
    """A licence family's unversioned names, and passages that identify it without naming it."""

    names: Sequence[str] = ()
    passages: Sequence[str] = ()
    # Many open licences also start by reserving rights, so any grant in the same document takes precedence.
    grants_rights: bool = True


# The passages are sentences from the licences' own texts and standard headers.
FAMILIES = {
    "AGPL": LicenceFamily(
        (
            "GNU Affero General Public",
            "Affero General Public",
            "GNU AGPL",
            "Affero GPL",
            "AGPL",
        ),
        (
            "your modified version must prominently offer all users interacting with it remotely",
        ),
    ),
    "Apache": LicenceFamily(
        ("Apache", "Apache Software"),
        (
            "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements.",
            "Unless required by applicable law or agreed to in writing, software distributed under the License is"
            ' distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND.',
        ),
    ),
    "Artistic": LicenceFamily(
        ("Artistic", "Perl Artistic"),
        (
            "the Copyright Holder maintains some semblance of artistic control over the development of the package",
        ),
    ),
    "BSD": LicenceFamily(
        (
            "BSD",
            "BSD 3-Clause",
            "3-Clause BSD",
            "New BSD",
            "Modified BSD",
            "Simplified BSD",
        ),
        (
            "Redistribution and use in source and binary forms, with or without modification, are permitted",
            "Redistributions of source code must retain the above copyright notice, this list of conditions",
            "Redistributions in binary form must reproduce the above copyright notice, this list of conditions",
        ),
    ),
    "Boost": LicenceFamily(
        ("Boost Software",),
        (
            "to any person or organization obtaining a copy of the software and accompanying documentation covered",
        ),
    ),
    "CC-BY": LicenceFamily(("CC BY", "Creative Commons Attribution")),
    "CC-BY-NC": LicenceFamily(
        (
            "CC BY-NC",
            "CC BY-NC-ND",
            "CC BY-NC-SA",
            "Creative Commons Attribution-NonCommercial",
            "Creative Commons Attribution-Non-Commercial",
            "Creative Commons Attribution-NonCommercial-NoDerivatives",
            "Creative Commons Attribution-NonCommercial-NoDerivs",
            "Creative Commons Attribution-NonCommercial-ShareAlike",
        )
    ),
    "CC-BY-ND": LicenceFamily(
        (
            "CC BY-ND",
            "Creative Commons Attribution-NoDerivatives",
            "Creative Commons Attribution-NoDerivs",
        )
    ),
    "CC-BY-SA": LicenceFamily(
        (
            "CC BY-SA",
            "Creative Commons Attribution-ShareAlike",
            "Creative Commons Attribution-Share Alike",
        )
    ),
    "CDDL": LicenceFamily(("CDDL", "Common Development and Distribution")),
    "EPL": LicenceFamily(("EPL", "Eclipse Public")),
    "EUPL": LicenceFamily(("EUPL", "European Union Public")),
    "GFDL": LicenceFamily(
        ("GNU Free Documentation", "GNU FDL", "GFDL"),
        ("with no Invariant Sections, no Front-Cover Texts, and no Back-Cover Texts",),
    ),
    "GPL": LicenceFamily(("GNU General Public", "GNU GPL", "GPL")),
    "ISC": LicenceFamily(
        ("ISC",),
        (
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee",
        ),
    ),
    "LGPL": LicenceFamily(
        (
            "GNU Lesser General Public",
            "GNU Library General Public",
            "Lesser General Public",
            "GNU LGPL",
            "LGPL",
        )
    ),
    "MIT": LicenceFamily(
        ("MIT", "Expat"),
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
            ' associated documentation files (the "Software"), to deal in the Software without restriction.',
            "this permission notice shall be included in all copies or substantial portions of the Software",
        ),
    ),
    "MPL": LicenceFamily(
        ("Mozilla Public", "MPL"),
        ('This Source Code Form is "Incompatible With Secondary Licenses"',),
    ),
    "Proprietary": LicenceFamily(
        passages=(
            "All rights reserved.",
            "Proprietary and confidential.",
            "No part of this publication may be reproduced",
            "may not be copied or distributed without the prior written permission",
            "Unauthorized copying of this file, via any medium, is strictly prohibited.",
        ),
        grants_rights=False,
    ),
    "Public-Domain": LicenceFamily(
        ("CC0", "Creative Commons Zero", "Unlicense"),
        (
            "Released into the public domain.",
            "Dedicated to the public domain.",
            "Placed in the public domain.",
            "This work is in the public domain.",
            "This is free and unencumbered software",
            "waived all copyright and related or neighboring rights",
            "waives, abandons, and surrenders all of Affirmer's Copyright and Related Rights",
        ),
    ),
    "Zlib": LicenceFamily(
        ("zlib", "zlib/libpng"),
        ("Altered source versions must be plainly marked as such",),
    ),
}

# Licence notice templates; {} is the licence name. The classifier is trained on every template-name combination.
NOTICE_TEMPLATES = (
    "Licensed under the {} License, Version 2.0.",
    "Licensed under {}.",
    "This work is licensed under a {} 4.0 International License.",
    "Released under the {} license.",
    "Released under {}.",
    "Distributed under the terms of the {} License.",
    "The text is available under the {} License; additional terms may apply.",
    "Published under the {}.",
    "This program is free software: you can redistribute it and/or modify it under the terms of the {} License as"
    " published by the Free Software Foundation, either version 3 of the License, or any later version.",
    "You should have received a copy of the {} License along with this program.",
    "See the {} License for more details.",
    "Use of this source code is governed by a {}-style license that can be found in the LICENSE file.",
    "The contents of this file are subject to the {} License.",
    "This program and the accompanying materials are made available under the terms of the {}.",
    "Permission is granted to copy, distribute and/or modify this document under the terms of the {} License.",
    "The code is covered by the {}.",
    "The library is {}-licensed.",
    "SPDX-License-Identifier: {}",
    "@license {}",
    "The {} License, Version 1.0",
    "Copyright 2001 The Authors. Provided under {} terms.",
)

# Minimum context required around a licence name to confirm a prediction.
STATEMENT_TEMPLATES = (
    "{} license",
    "{} licensed",
    "license: {}",
    "licensed as {}",
    "license identifier: {}",
    "under the {}",
    "terms of the {}",
    "conditions of the {}",
    "subject to the {}",
    "covered by the {}",
    "governed by the {}",
)

# Sentences that mention a licence without applying it to anything.
MENTION_TEMPLATES = (
    "Is the {} License compatible with ours?",
    "Unlike the {} license, a patent costs money.",
    "The talk compared the {} with its rivals.",
    "She wrote an essay about the history of {}.",
    "He worked under {} staff for two years.",
)

# Synthetic names representing licences that are not in the catalogue.
UNKNOWN_LICENCE_NAMES = (
    "Example Community",
    "Harbour Research",
    "Northwind Public",
    "Open Lantern Software",
    "Free Meadow Documentation",
    "General Quarry",
    "QRL",
    "LicenseRef-Other",
)

# Synthetic sentences that share vocabulary with the notices but do not refer to any catalogued licence.
HARD_NEGATIVES = (
    "She renewed her driving license last spring.",
    "The bar is licensed to sell wine under the new rules.",
    "He studied at MIT and later worked on software for the public schools.",
    "The Apache lived in the south-west long before version 2 of the map was drawn.",
    "The prisoner was released under the terms of the treaty.",
    "The museum is open to the general public free of charge.",
    "All seats are reserved, and human rights groups were not admitted.",
    "The gnu is a large antelope; the lesser kudu is smaller.",
    "Creative writing is taught in the commons, by an international staff.",
    "The attribution of this work to the painter is subject to doubt.",
    "Version 3.0 of the program was published by the foundation in May.",
    "You need written permission to modify the building or its source of water.",
    "A copy of the documentation files is available from the library.",
    "The domain was registered by a public body under applicable law.",
    "Mozilla released version 4.0 of its browser for BSD and other systems.",
    "The film takes some artistic license with the story, and the director took great artistic license too.",
    "Copyright law differs from one country to the next.",
    "Licensed under the terms of a separate agreement.",
    "See the license file distributed with this source code.",
    'The software is provided "as is", without warranty of any kind, express or implied.',
    "In no event shall the authors or copyright holders be liable for any claim, damages or other liability.",
)

# Words that carry no signal and appear inconsistently in notices.
STOP_WORDS = """
    a an and are as for in is it of on or that the this to with
    v version style international generic unported universal
""".split()
