"""Search templates for the names and standard notices of common licences, as published by their stewards."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """Text that identifies the licence ``label``. If ``key_phrases`` is empty, every word must match."""

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


# Version-independent names of three licence families.
FAMILY_NAMES = (
    Template("mit", "mit license"),
    Template("apache", "apache license"),
    Template("gpl", "general public license"),
)

# Names and SPDX tags that distinguish a licence from others in its family.
SPECIFIC_NAMES = (
    Template("apache-2.0", "Apache License, Version 2.0"),
    Template("gpl-2.0", "General Public License, version 2"),
    Template("gpl-3.0", "General Public License, version 3"),
    Template("lgpl", "Lesser General Public License"),
    Template("lgpl-2.1", "Lesser General Public License, version 2.1"),
    Template("lgpl-3.0", "Lesser General Public License, version 3"),
    Template("agpl", "Affero General Public License"),
    Template("agpl-3.0", "Affero General Public License, version 3"),
    Template("mpl", "Mozilla Public License"),
    Template("epl", "Eclipse Public License"),
    Template("bsl-1.0", "Boost Software License"),
    Template("cc0-1.0", "CC0 1.0"),
    Template("cc-by-4.0", "Creative Commons Attribution 4.0"),
    Template("cc-by-sa-4.0", "Creative Commons Attribution-ShareAlike 4.0"),
    Template("cc-by-nc-4.0", "Creative Commons Attribution-NonCommercial 4.0"),
    Template("all-rights-reserved", "All rights reserved"),
    *(
        Template(f"cc-{terms}-4.0", f"CC {terms} 4.0")
        for terms in "by by-sa by-nd by-nc by-nc-sa by-nc-nd".split()
    ),
    *(
        Template(tag, f"SPDX-License-Identifier: {tag}")
        for tag in (
            "mit",
            "isc",
            "apache-2.0",
            "bsd-2-clause",
            "bsd-3-clause",
            "mpl-2.0",
        )
        + ("gpl-2.0", "gpl-3.0", "lgpl-2.1", "lgpl-3.0", "agpl-3.0")
    ),
)

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: Redistributions of source code must retain the above copyright notice,
this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""

_BSD_NO_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_GNU_NOTICE = """is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as
published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version."""

# Standard licence grant notices found in files, which often omit the licence name.
NOTICES = (
    Template(
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software""",
        ("permission is hereby granted", "without restriction"),
    ),
    Template(
        "isc",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
        ("with or without fee is hereby granted", "appear in all copies"),
    ),
    Template(
        "bsd-2-clause",
        _BSD_CONDITIONS,
        ("are permitted provided", "must retain", "must reproduce"),
    ),
    Template(
        "bsd-3-clause",
        f"{_BSD_CONDITIONS} {_BSD_NO_ENDORSEMENT}",
        ("are permitted provided", "endorse or promote"),
    ),
    Template(
        "apache-2.0",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at""",
        ("apache", "except in compliance"),
    ),
    Template(
        "mpl-2.0",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
        not distributed with this file, You can obtain one at""",
        ("mozilla public license", "2.0"),
    ),
    Template(
        "zlib",
        """Permission is granted to anyone to use this software for any purpose, including commercial applications, and
        to alter it and redistribute it freely, subject to the following restrictions""",
        ("permission is granted", "including commercial applications"),
    ),
    Template(
        "unlicense",
        """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
        publish, use, compile, sell, or distribute this software""",
        ("unencumbered", "into the public domain"),
    ),
    *(
        Template(
            label,
            _GNU_NOTICE.format(name=name, version=version),
            (f"GNU {name}", f"version {version} of"),
        )
        for label, name, version in (
            ("gpl-2.0", "General Public License", "2"),
            ("gpl-3.0", "General Public License", "3"),
            ("lgpl-2.1", "Lesser General Public License", "2.1"),
            ("lgpl-3.0", "Lesser General Public License", "3"),
            ("agpl-3.0", "Affero General Public License", "3"),
        )
    ),
)

TEMPLATES = FAMILY_NAMES + SPECIFIC_NAMES + NOTICES
