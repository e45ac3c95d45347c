"""Short public notices that name a licence, by licence family."""

NOTICES: dict[str, tuple[str, ...]] = {
    "apache": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "This project is released under the Apache 2.0 license.",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "mit": (
        "Released under the MIT License.",
        "This software is distributed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files.",
        "SPDX-License-Identifier: MIT",
    ),
    "gpl": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License.",
        "Distributed under the GPL, version 2 or later.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ),
    "lgpl": (
        "This library is licensed under the GNU Lesser General Public License, version 2.1.",
        "You can redistribute this library under the terms of the GNU Lesser General Public License.",
        "SPDX-License-Identifier: LGPL-2.1-only",
    ),
    "agpl": (
        "This program is licensed under the GNU Affero General Public License, version 3.",
        "You can redistribute it and/or modify it under the terms of the GNU Affero General Public License.",
        "SPDX-License-Identifier: AGPL-3.0-or-later",
    ),
    "isc": (
        "Released under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.",
        "SPDX-License-Identifier: ISC",
    ),
    "boost": (
        "Distributed under the Boost Software License, Version 1.0.",
        "SPDX-License-Identifier: BSL-1.0",
    ),
    "epl": (
        "This program is made available under the terms of the Eclipse Public License 2.0.",
        "SPDX-License-Identifier: EPL-2.0",
    ),
    "eupl": (
        "Licensed under the European Union Public Licence, version 1.2.",
        "Licensed under the EUPL, Version 1.2 or later.",
        "SPDX-License-Identifier: EUPL-1.2",
    ),
    "bsd": (
        "Released under the 3-clause BSD License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met.",
        "Use of this source code is governed by a BSD-style license.",
        "SPDX-License-Identifier: BSD-3-Clause",
    ),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Released under the Mozilla Public License, version 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ),
    "cc-by": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Content is available under CC BY 3.0.",
    ),
    "cc-by-sa": (
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "Text is available under the Creative Commons Attribution-ShareAlike License.",
    ),
    "cc-by-nc": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "Content is available under CC BY-NC 3.0.",
    ),
    "public-domain": (
        "This work has been released into the public domain.",
        "To the extent possible under law, the author has waived all copyright and related rights to this work (CC0 1.0).",
        "This is free and unencumbered software released into the public domain.",
    ),
}

#: What the licences of each family are called.
NAMES: dict[str, tuple[str, ...]] = {
    "apache": ("Apache License", "Apache", "Apache 2.0", "Apache License 2.0"),
    "mit": ("MIT License", "MIT"),
    "gpl": ("GNU General Public License", "GPL", "GPLv2", "GPLv3", "GNU GPL", "GPL 3.0"),
    "lgpl": ("GNU Lesser General Public License", "LGPL", "LGPLv2.1", "LGPLv3", "GNU LGPL"),
    "agpl": ("GNU Affero General Public License", "AGPL", "AGPLv3", "GNU AGPL"),
    "isc": ("ISC License", "ISC"),
    "boost": ("Boost Software License", "Boost License", "BSL 1.0"),
    "epl": ("Eclipse Public License", "EPL", "EPL 2.0"),
    "eupl": ("European Union Public Licence", "EUPL", "EUPL 1.2"),
    "bsd": ("BSD License", "BSD", "BSD 2-clause", "BSD 3-clause"),
    "mpl": ("Mozilla Public License", "MPL", "MPL 2.0", "Mozilla Public License 2.0"),
    "cc-by": ("Creative Commons Attribution License", "CC BY", "CC BY 4.0"),
    "cc-by-sa": ("Creative Commons Attribution-ShareAlike License", "CC BY-SA", "CC BY-SA 4.0"),
    "cc-by-nc": ("Creative Commons Attribution-NonCommercial License", "CC BY-NC", "CC BY-NC 4.0"),
    "public-domain": ("public domain", "CC0"),
}

#: Short declarations around such a name, in English, German, French and Spanish.
DECLARATIONS: dict[str, tuple[str, ...]] = {
    family: tuple(form.format(name) for name in names for form in (
        "License: {}", "{} License", "under {}", "under the {}", "under the terms of {}", "under the terms of the {}",
        "Licensed under {}", "Released under the {}", "unter der {}", "sous licence {}", "bajo la licencia {}",
    ))
    for family, names in NAMES.items()
}

#: Sentences that speak of licences, or deny one, without giving it.
MENTIONS: tuple[str, ...] = tuple(
    form.format(names[0], other[0]) for names, other in zip(NAMES.values(), [*NAMES.values()][1:] + [*NAMES.values()][:1]) for form in (
        "This is not in the {}.", "It is not released under the {}.", "They decided not to release it under the {}.",
        "This file is not licensed under the {}.", "The {} is longer than the {}.", "The text of the {1} is much shorter than the {0}.",
        "She wrote an article about the {}.", "He compared the {1} with the {0}.",
    )
)

#: Sentences that use the same words without giving a licence.
OTHER_SENTENCES: tuple[str, ...] = (
    "He lost his driving license after the accident.",
    "The copyright dispute was settled in court last year.",
    "A fishing license costs ten dollars at the office.",
    "The license plate was found near the road.",
    "She was granted permission to visit the library.",
    "The restaurant applied for a license to sell wine.",
    "The public library opens its domain of study to everyone.",
    "All copyright questions go to the publisher of the book.",
    "The software company raised the price of each license.",
    "A new version of the program was released on Monday.",
    "The general public may use the park free of charge.",
    "Students at MIT built a small robot.",
    "The Apache helicopter landed behind the base.",
    "Licensed electricians must renew their papers every year.",
    "The minister lost the license debate in parliament.",
    "Creative people share common habits, says the study.",
)
