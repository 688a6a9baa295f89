"""Notices of public licenses, by SPDX identifier.

Short licenses stand here whole. A long license has its opening, which tells it from its
other versions, and the notice that its authors ask to be put on a work.
"""

from __future__ import annotations

from itertools import product

#: The end that BSD licenses share.
AS_IS = """This software is provided by the copyright holders and contributors "as is" and any express or implied warranties, including,
but not limited to, the implied warranties of merchantability and fitness for a particular purpose are disclaimed. In no event shall
the copyright holder or contributors be liable for any direct, indirect, incidental, special, exemplary, or consequential damages
(including, but not limited to, procurement of substitute goods or services; loss of use, data, or profits; or business interruption)
however caused and on any theory of liability, whether in contract, strict liability, or tort (including negligence or otherwise)
arising in any way out of the use of this software, even if advised of the possibility of such damage."""

BSD_2 = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following
conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""

NO_NAMES = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived
from this software without specific prior written permission."""

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files
(the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge,
publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so"""

ISC = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"

ISC_END = """The software is provided "as is" and the author disclaims all warranties with regard to this software including all implied
warranties of merchantability and fitness. In no event shall the author be liable for any special, direct, indirect, or consequential
damages or any damages whatsoever resulting from loss of use, data or profits, whether in an action of contract, negligence or other
tortious action, arising out of or in connection with the use or performance of this software."""

TEXTS = [
    ("MIT", f"{MIT}, subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."),
    ("MIT-0", f'{MIT}. The software is provided "as is", without warranty of any kind'),
    ("BSD-2-Clause", f"{BSD_2} {AS_IS}"),
    ("BSD-3-Clause", f"{BSD_2} 3. {NO_NAMES} {AS_IS}"),
    ("BSD-4-Clause", f"""{BSD_2} 3. All advertising materials mentioning features or use of this software must display the following acknowledgement:
        This product includes software developed by the organization. 4. {NO_NAMES} {AS_IS}"""),
    ("ISC", f"{ISC}, provided that the above copyright notice and this permission notice appear in all copies. {ISC_END}"),
    ("0BSD", f"{ISC}. {ISC_END}"),
    ("Zlib", """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any
        damages arising from the use of this software. Permission is granted to anyone to use this software for any purpose, including commercial
        applications, and to alter it and redistribute it freely, subject to the following restrictions: 1. The origin of this software must not be
        misrepresented; you must not claim that you wrote the original software."""),
    ("Unlicense", """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, compile,
        sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means."""),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("BSL-1.0", """Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying
        documentation covered by this license (the "Software") to use, reproduce, display, distribute, execute, and transmit the Software"""),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("WTFPL", "Everyone is permitted to copy and distribute verbatim or modified copies of this license document, and changing it is allowed as long as the name is changed."),
    ("Apache-2.0", """Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ Terms and conditions for use, reproduction, and distribution
        1. Definitions. "License" shall mean the terms and conditions for use, reproduction, and distribution as defined by Sections 1 through 9 of this document."""),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License."""),
    ("MPL-2.0", """Mozilla Public License Version 2.0 1. Definitions 1.1. "Contributor" means each individual or legal entity that creates, contributes
        to the creation of, or owns Covered Software."""),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-1.1", """Mozilla Public License Version 1.1 1. Definitions. 1.0.1. "Commercial Use" means distribution or otherwise making the Covered Code
        available to a third party."""),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1"),
    ("EPL-2.0", """Eclipse Public License - v 2.0 The accompanying program is provided under the terms of this Eclipse Public License ("Agreement").
        Any use, reproduction or distribution of the program constitutes recipient's acceptance of this Agreement."""),
    ("EPL-1.0", """Eclipse Public License - v 1.0 The accompanying program is provided under the terms of this Eclipse Public License ("Agreement").
        Any use, reproduction or distribution of the program constitutes recipient's acceptance of this Agreement."""),
    *((f"EPL-{v}", f"made available under the terms of the Eclipse Public License {mark}{v}") for v, mark in product(("1.0", "2.0"), ("", "v", "v. "))),
    ("GPL-1.0", """The license agreements of most software companies try to keep users at the mercy of those companies. By contrast, our General Public
        License is intended to guarantee your freedom to share and change free software"""),
    ("GPL-2.0", """GNU General Public License Version 2, June 1991. The licenses for most software are designed to take away your freedom to share and change it.
        By contrast, the GNU General Public License is intended to guarantee your freedom to share and change free software--to make sure the software is
        free for all its users. This General Public License applies to most of the Free Software Foundation's software and to any other program whose
        authors commit to using it."""),
    ("GPL-3.0", "The GNU General Public License is a free, copyleft license for software and other kinds of works. The licenses for most software and other practical works are designed"),
    ("AGPL-3.0", """The GNU Affero General Public License is a free, copyleft license for software and other kinds of works, specifically designed to ensure
        cooperation with the community in the case of network server software."""),
    ("LGPL-2.0", "This license, the Library General Public License, applies to some specially designated Free Software Foundation software, and to any other libraries whose authors decide to use it."),
    ("LGPL-2.1", """This license, the Lesser General Public License, applies to some specially designated software packages--typically libraries--of the Free
        Software Foundation and other authors who decide to use it."""),
    ("LGPL-3.0", """This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3 of the GNU General Public License,
        supplemented by the additional permissions listed below."""),
    ("GFDL-1.3", """GNU Free Documentation License Version 1.3, 3 November 2008"""),
    ("GFDL-1.2", """GNU Free Documentation License Version 1.2, November 2002"""),
    *((f"GFDL-{v}", f"under the terms of the GNU Free Documentation License, Version {v} or any later version published by the Free Software Foundation") for v in ("1.2", "1.3")),
    ("Artistic-1.0", """The intent of this document is to state the conditions under which a Package may be copied, such that the Copyright Holder maintains some
        semblance of artistic control over the development of the package"""),
    ("Artistic-2.0", "This license establishes the terms under which a given free software Package may be copied, modified, distributed, and/or redistributed."),
    ("CC0-1.0", "Creative Commons Legal Code CC0 1.0 Universal"),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
]

#: Names of the GNU licenses with the versions that notices on works state.
GNU = [("GPL", "General", ("1", "2", "3")), ("LGPL", "Library General", ("2",)), ("LGPL", "Lesser General", ("2.1", "3")), ("AGPL", "Affero General", ("3",))]
WORKS = [(f"{name}-{v if '.' in v else v + '.0'}", f"GNU {kind} Public License", v) for name, kind, versions in GNU for v in versions]
TERMS = "is free software: you can redistribute it and/or modify it under the terms of the {} as published by the Free Software Foundation"
GNU_NOTICES = [(name, form.format(title, v=v)) for name, title, v in WORKS for form in (
    TERMS + ", either version {v} of the License, or (at your option) any later version.",
    TERMS + ", version {v} of the License.",
    TERMS + "; version {v}.",
    "licensed under the {}, version {v}.",
    "licensed under the {} v{v}",
)]

#: Parts of the Creative Commons licenses: in identifiers, and in titles.
SHARED = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
          "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
CREATIVE_COMMONS = [(f"CC-{part}-{v}", text) for part, title in SHARED.items() for v, scope in (("4.0", "International"), ("3.0", "Unported")) for text in (
    f"Creative Commons {title} {v} {scope}", f"Creative Commons {title} {v} License", f"Licensed under CC {part} {v}.", f"creativecommons.org/licenses/{part}/{v}")]

SHORT = [
    ("MIT", "Released under the MIT License."), ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("ISC", "Licensed under the ISC License."),
    ("CC0-1.0", "creativecommons.org/publicdomain/zero/1.0"),
]

NOTICES = [*TEXTS, *GNU_NOTICES, *CREATIVE_COMMONS, *SHORT]
NOTICES += [(name, f"SPDX-License-Identifier: {name}") for name in sorted({name for name, _ in NOTICES})]
