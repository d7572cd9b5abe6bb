"""Default licence names and standard notices for licence scanning."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A licence's reference text, the key phrases that a match must contain, and the score of a full match."""

    label: str
    text: str
    key_phrases: list[str]
    relevance: float = 1.0


# Licence names mapped to labels. A name on its own scores half as much as a notice.
LICENSE_NAMES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# SPDX identifiers mapped to labels.
SPDX_IDENTIFIERS = {
    "MIT": "mit",
    "Apache-2.0": "apache",
    "GPL-2.0": "gpl",
    "GPL-3.0": "gpl",
    "LGPL-2.1": "lgpl",
    "LGPL-3.0": "lgpl",
    "AGPL-3.0": "agpl",
    "BSD-2-Clause": "bsd",
    "BSD-3-Clause": "bsd",
    "ISC": "isc",
    "MPL-2.0": "mpl",
}

# Excerpts from the published licence texts, and common one-line notices.
NOTICE_TEMPLATES = [
    LicenseTemplate("mit", "Released under the MIT License.", ["MIT License"]),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
        ["permission is hereby granted", "without restriction"],
    ),
    LicenseTemplate(
        "apache", "Licensed under the Apache License, Version 2.0", ["Apache License"]
    ),
    LicenseTemplate(
        "apache",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements.",
        ["Apache Software Foundation", "contributor license agreements"],
    ),
    LicenseTemplate(
        "gpl",
        "licensed under the GNU General Public License, version",
        ["GNU General Public License"],
    ),
    *[
        LicenseTemplate(
            label,
            f"you can redistribute it and/or modify it under the terms of the {name} "
            "as published by the Free Software Foundation",
            [name],
        )
        for label, name in [
            ("gpl", "GNU General Public License"),
            ("lgpl", "GNU Lesser General Public License"),
            ("agpl", "GNU Affero General Public License"),
        ]
    ],
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met",
        ["source and binary forms", "are permitted provided"],
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
        "is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
        ["with or without fee is hereby granted"],
    ),
    LicenseTemplate(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ["Mozilla Public License"],
    ),
    LicenseTemplate(
        "epl",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License",
        ["Eclipse Public License"],
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
        ["unencumbered software", "public domain"],
    ),
    LicenseTemplate("cc0", "CC0 1.0 Universal", ["CC0 1.0"]),
    *[
        LicenseTemplate(f"cc-{code.lower()}", name, [name])
        for code, elements in [
            ("BY", "Attribution"),
            ("BY-SA", "Attribution-ShareAlike"),
            ("BY-ND", "Attribution-NoDerivatives"),
            ("BY-NC", "Attribution-NonCommercial"),
            ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
            ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
        ]
        for version in ("3.0", "4.0")
        for name in (f"CC {code} {version}", f"Creative Commons {elements} {version}")
    ],
]

TEMPLATES = (
    *[
        LicenseTemplate(label, name, [name], 0.5)
        for name, label in LICENSE_NAMES.items()
    ],
    *[
        LicenseTemplate(
            label,
            f"SPDX-License-Identifier: {spdx_id}",
            [f"SPDX-License-Identifier: {spdx_id}"],
        )
        for spdx_id, label in SPDX_IDENTIFIERS.items()
    ],
    *NOTICE_TEMPLATES,
)
