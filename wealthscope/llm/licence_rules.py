"""Sentences that licences and licence notices consist of, the order they come in, and licence names."""

from itertools import product

#: Known sentences by identifier, as they are printed; {} stands for any words, such as a name.
SENTENCES = {
    # MIT, ISC and zlib texts
    "mit-grant": (
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated '
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
        "to permit persons to whom the Software is furnished to do so, subject to the following conditions:"
    ),
    "mit-keep-notice": (
        "The above copyright notice and this permission notice {} shall be included in all copies or substantial portions "
        "of the Software."
    ),
    "isc-grant": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "zlib-grant": (
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to "
        "alter it and redistribute it freely, subject to the following restrictions:"
    ),
    # BSD texts
    "bsd-grant": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met:"
    ),
    "bsd-source": (
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
        "disclaimer."
    ),
    "bsd-binary": (
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
        "following disclaimer in the documentation and/or other materials provided with the distribution."
    ),
    "bsd-no-endorsement": (
        "Neither the name of {} nor the names of {} may be used to endorse or promote products derived from this software "
        "without specific prior written permission."
    ),
    # Apache text
    "apache-definition": (
        '"License" shall mean the terms and conditions for use, reproduction, and distribution as defined by Sections 1 '
        "through 9 of this document."
    ),
    # MPL notice and text
    "mpl2-notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "mpl2-title": "Mozilla Public License Version 2.0",
    # GPL notices, which are cut at their semicolons
    "gpl-terms": (
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the "
        "Free Software Foundation;"
    ),
    "lgpl-terms": (
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by "
        "the Free Software Foundation;"
    ),
    "version-2-or-later": "either version 2 of the License, or (at your option) any later version.",
    "version-2.1-or-later": "either version 2.1 of the License, or (at your option) any later version.",
    "version-3-or-later": "either version 3 of the License, or (at your option) any later version.",
    "gpl3-terms": (
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the "
        "Free Software Foundation, either version 3 of the License, or (at your option) any later version."
    ),
    "lgpl3-terms": (
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by "
        "the Free Software Foundation, either version 3 of the License, or (at your option) any later version."
    ),
    "agpl3-terms": (
        "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by "
        "the Free Software Foundation, either version 3 of the License, or (at your option) any later version."
    ),
    # titles of the GPL texts
    "gpl2-title": "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
    "gpl3-title": "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "lgpl2-title": "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999",
    "lgpl3-title": "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "agpl3-title": "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
    # public domain
    "unlicense-domain": "This is free and unencumbered software released into the public domain.",
}

#: Sentences, in order, that establish a licence; other sentences may stand between them.
RULES = [
    ("MIT", ["mit-grant", "mit-keep-notice"]),
    ("ISC", ["isc-grant"]),
    ("Zlib", ["zlib-grant"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-no-endorsement"]),
    ("Apache-2.0", ["apache-definition"]),
    ("MPL-2.0", ["mpl2-notice"]),
    ("MPL-2.0", ["mpl2-title"]),
    ("GPL-2.0-or-later", ["gpl-terms", "version-2-or-later"]),
    ("GPL-3.0-or-later", ["gpl-terms", "version-3-or-later"]),
    ("GPL-3.0-or-later", ["gpl3-terms"]),
    ("LGPL-2.1-or-later", ["lgpl-terms", "version-2.1-or-later"]),
    ("LGPL-3.0-or-later", ["lgpl-terms", "version-3-or-later"]),
    ("LGPL-3.0-or-later", ["lgpl3-terms"]),
    ("AGPL-3.0-or-later", ["agpl3-terms"]),
    ("GPL-2.0-only", ["gpl2-title"]),
    ("GPL-3.0-only", ["gpl3-title"]),
    ("LGPL-2.1-only", ["lgpl2-title"]),
    ("LGPL-3.0-only", ["lgpl3-title"]),
    ("AGPL-3.0-only", ["agpl3-title"]),
    ("Unlicense", ["unlicense-domain"]),
]

#: A longer rule that includes a shorter one replaces its licence.
REPLACES = {"BSD-3-Clause": "BSD-2-Clause"}


def _names() -> dict[str, str]:
    """Names that notices call licences by, in lower case without punctuation, and their identifiers."""
    names = {
        "mit": "MIT",
        "expat": "MIT",
        "isc": "ISC",
        "zlib": "Zlib",
        "unlicense": "Unlicense",
        "bsd 2 clause": "BSD-2-Clause",
        "2 clause bsd": "BSD-2-Clause",
        "simplified bsd": "BSD-2-Clause",
        "bsd 3 clause": "BSD-3-Clause",
        "3 clause bsd": "BSD-3-Clause",
        "new bsd": "BSD-3-Clause",
        "cc0": "CC0-1.0",
        "boost software license": "BSL-1.0",
    }
    second = {
        "Apache-2.0": ("apache", "apache license"),
        "MPL-2.0": ("mpl", "mozilla public license"),
        "EPL-2.0": ("epl", "eclipse public license"),
    }
    for found, called in second.items():
        names |= {f"{name} {version}": found for name, version in product(called, ("2", "2 0", "v2", "v2 0", "v 2 0", "version 2", "version 2 0"))}
    gnu = [
        ("GPL", "general public license", "2.0"),
        ("GPL", "general public license", "3.0"),
        ("LGPL", "lesser general public license", "2.1"),
        ("LGPL", "lesser general public license", "3.0"),
        ("AGPL", "affero general public license", "3.0"),
    ]
    for short, full, number in gnu:
        called = (short.lower(), f"gnu {short.lower()}", f"gnu {full}")
        for name, before, version in product(called, (" ", " v", "v", " version "), (number, number.removesuffix(".0"))):
            plain = f"{name}{before}{version.replace('.', ' ')}"
            names[plain] = f"{short}-{number}-only"
            for later in ("or later", "or any later version", "or at your option any later version"):
                names[f"{plain} {later}"] = f"{short}-{number}-or-later"
    words = {"": "", " nc": " noncommercial", " sa": " sharealike", " nd": " noderivatives"}
    for use, change, number in product(("", " nc"), ("", " sa", " nd"), ("1.0", "2.0", "2.5", "3.0", "4.0")):
        found, version = f"CC-BY{use}{change}-{number}".upper().replace(" ", "-"), number.replace(".", " ")
        names[f"cc by{use}{change} {version}"] = names[f"creative commons attribution{words[use]}{words[change]} {version}"] = found
    return names


NAMES = _names()
