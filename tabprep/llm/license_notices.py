"""License notices under SPDX identifiers: short wordings, standard headers and full texts."""

from __future__ import annotations

import pkgutil

#: How works introduce the license that they name.
LEADS = ("licensed under", "released under", "distributed under", "available under", "published under", "under the terms of")
#: Names of licenses, as they follow such an introduction.
NAMES = {
    "Apache-2.0": ("the Apache License, Version 2.0", "the Apache License 2.0", "the Apache 2.0 License", "Apache 2.0", "Apache-2.0"),
    "MIT": ("the MIT License", "the MIT Licence", "an MIT License", "MIT License", "MIT"),
    "ISC": ("the ISC License", "ISC License"),
    "BSD-2-Clause": ("the BSD 2-Clause License", "the 2-Clause BSD License", "the Simplified BSD License", "BSD-2-Clause"),
    "BSD-3-Clause": ("the BSD 3-Clause License", "the 3-Clause BSD License", "the New BSD License", "BSD-3-Clause"),
    "Unlicense": ("the Unlicense",),
    "Zlib": ("the zlib License",),
    "BSL-1.0": ("the Boost Software License, Version 1.0",),
    "EPL-2.0": ("the Eclipse Public License 2.0", "the Eclipse Public License, Version 2.0", "the Eclipse Public License v2.0"),
    "MPL-1.1": ("the Mozilla Public License, Version 1.1", "the Mozilla Public License 1.1"),
    "MPL-2.0": ("the Mozilla Public License, Version 2.0", "the Mozilla Public License 2.0", "the Mozilla Public License, v. 2.0", "MPL 2.0"),
    "CC0-1.0": ("CC0 1.0", "the CC0 1.0 Universal", "the Creative Commons CC0 1.0 Universal"),
}
for _id, _name, _short, _versions in (
    ("GPL", "GNU General Public License", "GPL", ("2", "3")),
    ("LGPL", "GNU Lesser General Public License", "LGPL", ("2.1", "3")),
    ("AGPL", "GNU Affero General Public License", "AGPL", ("3",)),
    ("GFDL", "GNU Free Documentation License", "GFDL", ("1.2", "1.3")),
):
    for _v in _versions:
        _forms = (f"the {_name}, version {_v}", f"the {_name} v{_v}", f"the GNU {_short} v{_v}", f"the {_short}v{_v}", f"{_short}v{_v}", f"the GNU {_short} version {_v}")
        NAMES[f"{_id}-{_v if '.' in _v else _v + '.0'}"] = _forms
    _first = {"GPL": "1.0", "LGPL": "2.0", "AGPL": "1.0", "GFDL": "1.1"}[_id]
    NAMES[f"{_id}-{_first}-or-later"] = (f"the {_name}", f"the GNU {_short}")
_CREATIVE = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
for _id, _name in _CREATIVE.items():
    for _v, _place in (("4.0", "International"), ("3.0", "Unported")):
        _long = f"Creative Commons {_name} {_v}"
        NAMES[f"CC-{_id}-{_v}"] = (f"CC {_id} {_v}", f"a {_long} {_place} License", f"the {_long} {_place} License", f"a {_long} License", f"the {_long} License")

NOTICES: dict[str, str | tuple[str, ...]] = {i: tuple(f"{lead} {name}" for name in names for lead in LEADS) for i, names in NAMES.items()}
for _v in ("2", "3"):
    NOTICES[f"GPL-{_v}.0"] += (f"This work is licensed under the GNU General Public License, version {_v}",)
_REDISTRIBUTION = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"
NOTICES["BSD-3-Clause"] += (_REDISTRIBUTION,)


def _gnu_header(name: str, version: str, subject: str = "program", sign: str = ":") -> str:
    return (
        f"This {subject} is free software{sign} you can redistribute it and/or modify it under the terms of the {name} as published by "
        f"the Free Software Foundation, either version {version} of the License, or (at your option) any later version."
    )


NOTICES |= {
    f"{i} header": tuple(_gnu_header(name, version, subject) for subject in ("program", "library"))
    for i, name, version in (
        ("GPL-2.0", "GNU General Public License", "2"),
        ("GPL-3.0", "GNU General Public License", "3"),
        ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
        ("LGPL-3.0", "GNU Lesser General Public License", "3"),
        ("AGPL-3.0", "GNU Affero General Public License", "3"),
    )
}
NOTICES |= {
    "Apache-2.0 header": (
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. "
        "You may obtain a copy of the License at"
    ),
    "MPL-2.0 header": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with "
        "this file, You can obtain one at"
    ),
    "MIT text": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
        "(the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software"
    ),
    "ISC text": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that "
        "the above copyright notice and this permission notice appear in all copies."
    ),
    "BSD-2-Clause text": (
        f"{_REDISTRIBUTION}: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
        "disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following "
        "disclaimer in the documentation and/or other materials provided with the distribution. THIS SOFTWARE IS PROVIDED BY"
    ),
    "BSD-3-Clause text": (
        f"{_REDISTRIBUTION}: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
        "disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following "
        "disclaimer in the documentation and/or other materials provided with the distribution. 3. Neither the name of the copyright holder nor "
        "the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."
    ),
    "Unlicense text": (
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, compile, sell, or "
        "distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means."
    ),
    "Zlib text": (
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute "
        "it freely, subject to the following restrictions"
    ),
    "BSL-1.0 text": (
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation "
        "covered by this license (the \"Software\") to use, reproduce, display, distribute, execute, and transmit the Software"
    ),
}
NOTICES |= {
    f"CC-{i}-4.0 text": (
        "By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and conditions of this "
        f"Creative Commons {name} 4.0 International Public License"
    )
    for i, name in _CREATIVE.items()
}
_FULL = "Apache-2.0 Artistic-1.0 CC0-1.0 GFDL-1.2 GFDL-1.3 GPL-1.0 GPL-2.0 GPL-3.0 LGPL-2.0 LGPL-2.1 LGPL-3.0 MPL-1.1 MPL-2.0".split()
NOTICES |= {f"{i} text": pkgutil.get_data(__package__, f"license_texts/{i}.txt").decode() for i in _FULL}

# The terms of the AGPL are those of the GPL but for its name and the section on use over a network.
_before, _, _rest = NOTICES["GPL-3.0 text"].partition("  13. Use with the GNU Affero General Public License.")
NOTICES["AGPL-3.0 text"] = (
    _before.replace("GNU GENERAL PUBLIC", "GNU AFFERO GENERAL PUBLIC").replace("GNU General Public", "GNU Affero General Public")
    + "13. Remote Network Interaction; Use with the GNU General Public License. Notwithstanding any other provision of this License, if you "
    "modify the Program, your modified version must prominently offer all users interacting with it remotely through a computer network (if your "
    "version supports such interaction) an opportunity to receive the Corresponding Source of your version by providing access to the "
    "Corresponding Source from a network server at no charge, through some standard or customary means of facilitating copying of software. "
    + _rest[_rest.index("  14. Revised Versions") :].replace("GNU General Public", "GNU Affero General Public")
)
