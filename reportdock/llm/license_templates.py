"""Default notice templates for licence detection."""

from typing import NamedTuple


class Template(NamedTuple):
    """The standard text of a licence notice. Braces mark the required key phrases."""

    label: str
    wording: str


# Short phrases that identify a licence anywhere in a document.
MENTIONS = (
    Template("mit", "{under the MIT license}"),
    Template("apache-2", "{Apache License, Version 2}"),
    Template("cc-by-nc", "{CC BY-NC}"),
)

# SPDX identifier for each label, without suffixes such as `-only` or `-3-Clause`.
_SPDX = {
    "agpl-3": "AGPL-3.0",
    "apache-2": "Apache-2.0",
    "artistic-2": "Artistic-2.0",
    "bsd": "BSD",
    "bsl-1": "BSL-1.0",
    "cc-by": "CC-BY-4.0",
    "cc-by-nd": "CC-BY-ND",
    "cc-by-sa": "CC-BY-SA",
    "cc0": "CC0-1.0",
    "epl-2": "EPL-2.0",
    "gfdl": "GFDL",
    "gpl-2": "GPL-2.0",
    "gpl-3": "GPL-3.0",
    "isc": "ISC",
    "lgpl-2.1": "LGPL-2.1",
    "lgpl-3": "LGPL-3.0",
    "mit": "MIT",
    "mpl-2": "MPL-2.0",
    "unlicense": "Unlicense",
    "zlib": "Zlib",
}

# The standard notices and opening sentences of common public licences.
NOTICES = (
    Template(
        "mit",
        "{Permission is hereby granted, free of charge}, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "{without restriction}",
    ),
    *(
        Template(label, f"{{SPDX-License-Identifier: {spdx_id}}}")
        for label, spdx_id in _SPDX.items()
    ),
    Template(
        "bsd",
        "{Redistribution and use in source and binary forms}, with or without modification, "
        "{are permitted} provided that the following conditions are met",
    ),
    Template(
        "isc",
        "{Permission to use, copy, modify}, and/or distribute this software for any purpose "
        "{with or without fee} is hereby granted",
    ),
    Template("gpl-2", "licensed under the {GNU General Public License}, {version 2}"),
    Template("gpl-3", "licensed under the {GNU General Public License}, {version 3}"),
    *(
        Template(
            label,
            f"you can redistribute it and/or modify it under the terms of the {{{name}}} as "
            f"published by the Free Software Foundation, either {{version {version}}} "
            "of the License",
        )
        for label, name, version in (
            ("gpl-2", "GNU General Public License", "2"),
            ("gpl-3", "GNU General Public License", "3"),
            ("lgpl-2.1", "GNU Lesser General Public License", "2.1"),
            ("lgpl-3", "GNU Lesser General Public License", "3"),
            ("agpl-3", "GNU Affero General Public License", "3"),
        )
    ),
    Template(
        "mpl-2",
        "This Source Code Form is subject to the terms of the {Mozilla Public License}, v. {2.0}",
    ),
    Template(
        "unlicense",
        "This is {free and unencumbered software} released into the {public domain}",
    ),
    Template("artistic-2", "licensed under the {Artistic License 2.0}"),
    Template("bsl-1", "Distributed under the {Boost Software License}, Version 1.0"),
    Template(
        "epl-2", "made available under the terms of the {Eclipse Public License 2.0}"
    ),
    Template("gfdl", "under the terms of the {GNU Free Documentation License}"),
    Template(
        "zlib",
        "{The origin of this software must not be misrepresented}; you must not claim that you "
        "wrote the original software",
    ),
    Template("cc0", "dedicated under {CC0 1.0} Universal"),
    Template("cc-by", "licensed under {CC BY 4.0}"),
    Template("cc-by", "{Creative Commons Attribution 4.0} International License"),
    Template("cc-by-sa", "licensed under {CC BY-SA}"),
    Template("cc-by-sa", "{Creative Commons Attribution-ShareAlike} License"),
    Template("cc-by-nd", "licensed under {CC BY-ND}"),
    Template("cc-by-nd", "{Creative Commons Attribution-NoDerivatives} License"),
    Template("cc-by-nc", "{Creative Commons Attribution-NonCommercial} License"),
    Template("all-rights-reserved", "{All rights reserved}"),
)

TEMPLATES = MENTIONS + NOTICES
