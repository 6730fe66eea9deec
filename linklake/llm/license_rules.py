"""License detection rules, grouped by descending priority.

Each line contains a label, a keyword and a regex pattern. Patterns match whole words in normalized
text: A to Z are lowercased and each run of non-alphanumeric ASCII characters becomes one space, so
`GPL-2.0+` becomes `gpl 2 0`. Every match must contain the keyword, or one of several joined by `|`.
Labels use SPDX license identifiers where available.
"""

# False positives that resemble a license grant. They have no label and suppress overlapping matches.
NEGATION_RULES = r"""
-  not        (is|are|was|were) not (licen[sc]ed|released|distributed|available|covered) (under|by) (the |an? |any )?(gnu )?\w+
-  longer     no longer (licen[sc]ed|released|distributed|available) under (the |an? )?(gnu )?\w+
-  domain     not (in|part of) the public domain
-  domain     public domain (name|registry|registrar)s?
-  driver|drivers|driving|fishing|hunting|marriage|liquor  (driver s|drivers|driving|fishing|hunting|marriage|liquor) licen[sc]e( agreement)?
-  plate|plates  \w+ licen[sc]e plates?
"""

SPDX_TAG_RULES = r"""
mit                spdx  spdx license identifier mit
mit-0              spdx  spdx license identifier mit 0
apache-1.1         spdx  spdx license identifier apache 1 1
apache-2.0         spdx  spdx license identifier apache 2 0
gpl-1.0            spdx  spdx license identifier gpl 1 0( only| or later)?
gpl-2.0            spdx  spdx license identifier gpl 2 0( only)?
gpl-2.0-or-later   spdx  spdx license identifier gpl 2 0 or later
gpl-3.0            spdx  spdx license identifier gpl 3 0( only)?
gpl-3.0-or-later   spdx  spdx license identifier gpl 3 0 or later
lgpl-2.0           spdx  spdx license identifier lgpl 2 0( only| or later)?
lgpl-2.1           spdx  spdx license identifier lgpl 2 1( only| or later)?
lgpl-3.0           spdx  spdx license identifier lgpl 3 0( only| or later)?
agpl-3.0           spdx  spdx license identifier agpl 3 0( only| or later)?
0bsd               spdx  spdx license identifier 0bsd
bsd-2-clause       spdx  spdx license identifier bsd 2 clause
bsd-3-clause       spdx  spdx license identifier bsd 3 clause
bsd-4-clause       spdx  spdx license identifier bsd 4 clause
isc                spdx  spdx license identifier isc
mpl-1.1            spdx  spdx license identifier mpl 1 1
mpl-2.0            spdx  spdx license identifier mpl 2 0
epl-1.0            spdx  spdx license identifier epl 1 0
epl-2.0            spdx  spdx license identifier epl 2 0
eupl-1.2           spdx  spdx license identifier eupl 1 2
cddl-1.0           spdx  spdx license identifier cddl 1 0
bsl-1.0            spdx  spdx license identifier bsl 1 0
busl-1.1           spdx  spdx license identifier busl 1 1
zlib               spdx  spdx license identifier zlib
unlicense          spdx  spdx license identifier unlicense
cc0-1.0            spdx  spdx license identifier cc0 1 0
artistic-2.0       spdx  spdx license identifier artistic 2 0
ofl-1.1            spdx  spdx license identifier ofl 1 1
psf-2.0            spdx  spdx license identifier (psf|python) 2 0
custom             spdx  spdx license identifier licenseref \w+
"""

LICENSE_TEXT_RULES = r"""
mit                obtaining        permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
mit                substantial      this permission notice (including the next paragraph )?shall be included in all copies or substantial portions of the software
x11                consortium       the name of the x consortium shall not be used in advertising
ncsa               deal             to deal with the software without restriction
bsl-1.0            obtaining        permission is hereby granted free of charge to any person or organization obtaining a copy of the software
bsl-1.0            processor        solely in the form of machine executable object code generated by a source language processor
ofl-1.1            font             permission is hereby granted free of charge to any person obtaining a copy of the font software
ofl-1.1            font             neither the font software nor any of its individual components in original or modified versions may be sold by itself
unicode            unicode          to any person obtaining a copy of (the )?unicode data files
isc                hereby           distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice
0bsd               hereby           distribute this software for any purpose with or without fee is hereby granted the software is provided
hpnd               hereby           distribute this software and its documentation for any purpose and without fee is hereby granted
postgresql         hereby           for any purpose without fee and without a written agreement is hereby granted
bsd                redistribution   redistribution and use in source and binary forms with or without modification are permitted
bsd-2-clause       redistribution   redistribution and use in source and binary forms (\S+ ){40,90}?provided with the distribution this software is provided
bsd-3-clause       endorse          redistribution and use in source and binary forms (\S+ ){40,130}?to endorse or promote products
bsd-4-clause       advertising      redistribution and use in source and binary forms (\S+ ){40,90}?all advertising materials mentioning (\S+ ){10,70}?to endorse or promote products derived
bsd-3-clause-clear patent           no express or implied licenses to any party s patent rights are granted by this license
apache-2.0         compliance       licensed under the apache license version 2 0 the \S+ you may not use this file except in compliance with the license
apache-2.0         asf              licensed to the apache software foundation asf under one or more contributor license agreements
apache-2.0         reproduction     terms and conditions for use reproduction and distribution 1 definitions
apache-2.0         reproduction     reproduction and distribution as defined by sections 1 through 9 of this document
apache             apache           this product includes software developed (by|at) the apache software foundation
gpl-1.0            february         gnu general public license version 1 february 1989
gpl-2.0            1991             gnu general public license version 2 june 1991
gpl-3.0            2007             gnu general public license version 3 29 june 2007
gpl-3.0            copyleft         the gnu general public license is a free copyleft license for software and other kinds of works
gpl-2.0            gnu              gnu general public licen[sc]e as published by the free software foundation (inc )?(either )?version 2
gpl-3.0            gnu              gnu general public licen[sc]e as published by the free software foundation (inc )?(either )?version 3
gpl-2.0-or-later   gnu              gnu general public licen[sc]e as published by the free software foundation (inc )?either version 2 (of the licen[sc]e )?or at your option any later version
gpl-3.0-or-later   gnu              gnu general public licen[sc]e as published by the free software foundation (inc )?either version 3 (of the licen[sc]e )?or at your option any later version
lgpl-2.0           gnu              gnu (library|lesser) general public licen[sc]e as published by the free software foundation (either )?version 2
lgpl-2.1           gnu              gnu lesser general public licen[sc]e as published by the free software foundation (either )?version 2 1
lgpl-3.0           gnu              gnu lesser general public licen[sc]e as published by the free software foundation (either )?version 3
lgpl-3.0           incorporates     lesser general public license incorporates the terms and conditions of version 3 of the gnu general public license
agpl-3.0           affero           gnu affero general public licen[sc]e as published by the free software foundation (either )?version 3
agpl-3.0           cooperation      specifically designed to ensure cooperation with the community in the case of network server software
gfdl               invariant        with no invariant sections (with )?no front cover texts and (with )?no back cover texts
classpath-exception  independent    give you permission to link this library with independent modules to produce an executable
fsfap              royalty          copying and distribution of this file with or without modification are permitted in any medium without royalty
fsful              unlimited        the free software foundation gives unlimited permission to copy (and or )?distribute
mpl-2.0            mozilla          this source code form is subject to the terms of the mozilla public license v 2 0
mpl-2.0            mpl              if a copy of the mpl was not distributed with this file
mpl-1.1            mozilla          the contents of this file are subject to the mozilla public license version 1 1
epl-1.0            accompanying     the accompanying materials are made available under the terms of the eclipse public license v ?1 0
epl-2.0            accompanying     the accompanying materials are made available under the terms of the eclipse public license (v ?)?2 0
cddl               cddl             include this cddl header in each file
zlib               misrepresented   the origin of this software must not be misrepresented you must not claim that you wrote the original software
libpng             png              the png reference library is supplied \S*as is\S*
unlicense          unencumbered     this is free and unencumbered software released into the public domain
unlicense          compile          anyone is free to copy modify publish use compile sell or distribute this software
cc0-1.0            neighboring      has (waived|dedicated) all copyright and related (or|and) neighboring rights
beerware           beer             you think this stuff is worth it you can buy me a beer in return
json               evil             the software shall be used for good not evil
blessing           blessing         in place of a legal notice here is a blessing
openssl            openssl          this product includes software developed by the openssl project
php                php              this product includes php( software)? freely available from
psf-2.0            psf              this license agreement is between the python software foundation psf
perl               perl             under the same terms as (the )?perl( 5)?( programming language system)? itself
artistic           semblance        the copyright holder maintains some semblance of artistic control
lppl               lppl             this work has the lppl maintenance status
busl-1.1           change           effective on the change date or the fourth anniversary of the first publicly available distribution
elastic-2.0        hosted           you may not provide the software to third parties as a hosted or managed service
commons-clause     sell             the license does not grant to you the right to sell the software
ogl-uk             sector           contains public sector information licensed under the open government licence
us-government      105              (title 17|17 u s c) (\S+ ){0,3}?105
proprietary        unauthorized|unauthorised  unauthori[sz]ed copying of this file via any medium is strictly prohibited
proprietary        reproduced       no part of this (publication|book|document|work|website) may be reproduced
proprietary        rewritten        this material may not be published broadcast rewritten or redistributed
"""

VERSIONED_NAME_RULES = r"""
apache-1.0         apache           apache (software )?(licen[sc]e )?(version |v ?)?1 0
apache-1.1         apache           apache (software )?licen[sc]e (version |v ?)?1 1
apache-2.0         apache           apache (software )?licen[sc]e (version |v ?)?2( 0)?
apache-2.0         apache           apache (v ?)?2( 0)? licen[sc]ed?|under (the )?apache (v ?)?2 0
gpl-1.0            general          general public licen[sc]e (gpl )?(version |v ?)1( 0)?
gpl-2.0            general          general public licen[sc]e (gpl )?((version |v ?)2( 0)?|2 0)
gpl-3.0            general          general public licen[sc]e (gpl )?((version |v ?)3( 0)?|3 0)
gpl-2.0            general          version 2 of the gnu general public licen[sc]e
gpl-3.0            general          version 3 of the gnu general public licen[sc]e
gpl-2.0-or-later   later            (general public licen[sc]e |gpl ?)(version |v ?)?2( 0)? or (any )?later
gpl-3.0-or-later   later            (general public licen[sc]e |gpl ?)(version |v ?)?3( 0)? or (any )?later
gpl-2.0            gpl|gplv2|gpl2   gpl(( version | v ?|v)?2( 0)?| 2 0)
gpl-3.0            gpl|gplv3|gpl3   gpl(( version | v ?|v)?3( 0)?| 3 0)
lgpl-2.0           general          (library|lesser) general public licen[sc]e (lgpl )?(version |v ?)?2( 0)?( or (any )?later)?
lgpl-2.1           lesser           lesser general public licen[sc]e (lgpl )?(version |v ?)?2 1( or (any )?later)?
lgpl-3.0           lesser           lesser general public licen[sc]e (lgpl )?(version |v ?)?3( 0)?( or (any )?later)?
lgpl-2.0           lgpl|lgplv2      lgpl( version | v ?|v| )2( 0)?
lgpl-2.1           lgpl|lgplv2      lgpl( version | v ?|v| )2 1
lgpl-3.0           lgpl|lgplv3      lgpl( version | v ?|v| )3( 0)?
agpl-1.0           affero           affero general public licen[sc]e (version |v ?)1( 0)?
agpl-3.0           affero           affero (general public licen[sc]e|gpl) (agpl )?(version |v ?)?3( 0)?( or (any )?later)?
agpl-3.0           agpl|agplv3      agpl( version | v ?|v| )3( 0)?
gfdl-1.1           documentation|gfdl  (free documentation licen[sc]e|gfdl) (version |v ?)?1 1
gfdl-1.2           documentation|gfdl  (free documentation licen[sc]e|gfdl) (version |v ?)?1 2
gfdl-1.3           documentation|gfdl  (free documentation licen[sc]e|gfdl) (version |v ?)?1 3
mpl-1.0            mozilla|mpl      (mozilla public licen[sc]e|mpl) (version |v ?)?1 0
mpl-1.1            mozilla|mpl      (mozilla public licen[sc]e|mpl) (version |v ?)?1 1
mpl-2.0            mozilla|mpl      (mozilla public licen[sc]e|mpl) (version |v ?)?2( 0)?
epl-1.0            eclipse|epl      (eclipse public licen[sc]e|epl) (version |v ?)?1 0
epl-2.0            eclipse|epl      (eclipse public licen[sc]e|epl) (version |v ?)?2 0
cpl-1.0            common|cpl       (common public licen[sc]e|cpl) (version |v ?)?1 0
cddl-1.0           common|cddl      (common development and distribution licen[sc]e|cddl) (version |v ?)?1 0
cddl-1.1           common|cddl      (common development and distribution licen[sc]e|cddl) (version |v ?)?1 1
eupl-1.1           european|eupl    (european union public licen[sc]e|eupl) (version |v ?)?1 1
eupl-1.2           european|eupl    (european union public licen[sc]e|eupl) (version |v ?)?1 2
artistic-1.0       artistic         artistic (licen[sc]e )?(version |v ?)?1 0
artistic-2.0       artistic         artistic (licen[sc]e )?(version |v ?)?2 0
afl-2.1            academic|afl     (academic free licen[sc]e|afl) (version |v ?)?2 1
afl-3.0            academic|afl     (academic free licen[sc]e|afl) (version |v ?)?3 0
osl-2.1            software|osl     (open software licen[sc]e|osl) (version |v ?)?2 1
osl-3.0            software|osl     (open software licen[sc]e|osl) (version |v ?)?3 0
ecl-2.0            educational      educational community licen[sc]e (version |v ?)?2 0
apsl-2.0           apple|apsl       (apple public source licen[sc]e|apsl) (version |v ?)?2 0
lppl-1.3           latex|lppl       (latex project public licen[sc]e|lppl) (either )?(version |v ?)?1 3[abc]?
ofl-1.1            font|ofl         (open font licen[sc]e|ofl) (version |v ?)?1 1
zpl-2.1            zope|zpl         (zope public licen[sc]e|zpl) (version |v ?)?2 1
php-3.01           php              php licen[sc]e (version |v ?)?3 01|version 3 01 of the php licen[sc]e
cecill-2.1         cecill           cecill (version |v ?)?2 1
cecill-b           cecill           cecill b
cecill-c           cecill           cecill c
mulanpsl-2.0       mulan|mulanpsl   mulan( psl|psl| permissive software licen[sc]e) (version |v ?)?2( 0)?
elastic-2.0        elastic          elastic licen[sc]e (version |v ?)?2( 0)?
ogl-uk-3.0         government|ogl   (open government licen[sc]e|ogl) (version |v ?)?3( 0)?
dl-de-by-2.0       datenlizenz      datenlizenz deutschland (– )?namensnennung (– )?version 2 0
dl-de-zero-2.0     datenlizenz      datenlizenz deutschland (– )?zero (– )?version 2 0
etalab-2.0         ouverte|etalab   (licence ouverte|etalab) (version |v ?)?2 0
mit-0              mit              mit (no attribution( licen[sc]e)?|0 licen[sc]e)
0bsd               bsd              (zero clause bsd|bsd zero clause)( licen[sc]e)?
bsd-1-clause       bsd              (bsd (1|one) clause|(1|one) clause bsd)( licen[sc]e)?
bsd-2-clause       bsd              (bsd (2|two) clause|(2|two) clause bsd)( licen[sc]e)?
bsd-2-clause       bsd|freebsd      (simplified bsd|freebsd) licen[sc]e
bsd-3-clause       bsd              (bsd (3|three) clause|(3|three) clause bsd)( licen[sc]e)?
bsd-3-clause       bsd              (new|modified|revised) bsd licen[sc]e
bsd-3-clause-clear bsd              bsd 3 clause clear( licen[sc]e)?|clear bsd licen[sc]e
bsd-4-clause       bsd              (bsd (4|four) clause|(4|four) clause bsd)( licen[sc]e)?|original bsd licen[sc]e
cc0-1.0            cc0              cc0 1 0( universal)?
cc-by-2.0          cc|attribution   (cc by|commons attribution) 2 0
cc-by-2.5          cc|attribution   (cc by|commons attribution) 2 5
cc-by-3.0          cc|attribution   (cc by|commons attribution) 3 0
cc-by-4.0          cc|attribution   (cc by|commons attribution) 4 0
cc-by-sa-2.0       cc|attribution   (cc by sa|(commons )?attribution share ?alike( licen[sc]e)?) 2 0
cc-by-sa-2.5       cc|attribution   (cc by sa|(commons )?attribution share ?alike( licen[sc]e)?) 2 5
cc-by-sa-3.0       cc|attribution   (cc by sa|(commons )?attribution share ?alike( licen[sc]e)?) 3 0
cc-by-sa-4.0       cc|attribution   (cc by sa|(commons )?attribution share ?alike( licen[sc]e)?) 4 0
cc-by-nc-2.0       cc|attribution   (cc by nc|(commons )?attribution non ?commercial) 2 0
cc-by-nc-3.0       cc|attribution   (cc by nc|(commons )?attribution non ?commercial) 3 0
cc-by-nc-4.0       cc|attribution   (cc by nc|(commons )?attribution non ?commercial) 4 0
cc-by-nd-2.0       cc|attribution   (cc by nd|(commons )?attribution no ?deriv(s|atives)) 2 0
cc-by-nd-3.0       cc|attribution   (cc by nd|(commons )?attribution no ?deriv(s|atives)) 3 0
cc-by-nd-4.0       cc|attribution   (cc by nd|(commons )?attribution no ?deriv(s|atives)) 4 0
cc-by-nc-sa-2.0    cc|attribution   (cc by nc sa|(commons )?attribution non ?commercial share ?alike) 2 0
cc-by-nc-sa-3.0    cc|attribution   (cc by nc sa|(commons )?attribution non ?commercial share ?alike) 3 0
cc-by-nc-sa-4.0    cc|attribution   (cc by nc sa|(commons )?attribution non ?commercial share ?alike) 4 0
cc-by-nc-nd-2.0    cc|attribution   (cc by nc nd|(commons )?attribution non ?commercial no ?deriv(s|atives)) 2 0
cc-by-nc-nd-3.0    cc|attribution   (cc by nc nd|(commons )?attribution non ?commercial no ?deriv(s|atives)) 3 0
cc-by-nc-nd-4.0    cc|attribution   (cc by nc nd|(commons )?attribution non ?commercial no ?deriv(s|atives)) 4 0
"""

URL_RULES = r"""
mit                mit              (opensource org|choosealicense com) licenses? mit|mit license org
apache-2.0         apache           apache org licenses license 2 0|opensource org licenses? apache 2 0
gpl                gnu              gnu org (licenses|copyleft) gpl (html|txt)
lgpl               gnu              gnu org (licenses lgpl|copyleft lesser) (html|txt)
agpl               gnu              gnu org licenses agpl (html|txt)
gfdl               gnu              gnu org (licenses|copyleft) fdl
isc                isc              opensource org licenses? isc
bsd                bsd              opensource org licenses bsd license
epl-1.0            eclipse          eclipse org legal epl v10
bsd-3-clause       eclipse          eclipse org org documents edl v10
bsl-1.0            boost            boost org license 1 0
unlicense          unlicense        unlicense org
wtfpl              wtfpl            wtfpl net|sam zoy org wtfpl
ofl                sil|openfontlicense  scripts sil org ofl|openfontlicense org
openssl            openssl          openssl org source license
w3c                w3               w3 org consortium legal (\d+ )?copyright (software|documents)
unicode            unicode          unicode org (copyright html|license txt|terms of use)
odbl               opendatacommons  opendatacommons org licenses odbl
odc-by             opendatacommons  opendatacommons org licenses by
pddl               opendatacommons  opendatacommons org licenses pddl
ogl-uk             nationalarchives  nationalarchives gov uk doc open government licence
cc0-1.0            creativecommons  creativecommons org publicdomain zero 1 0
public-domain      creativecommons  creativecommons org (publicdomain mark|licenses publicdomain)
cc-by              creativecommons  creativecommons org licenses by
cc-by-3.0          creativecommons  creativecommons org licenses by 3 0
cc-by-4.0          creativecommons  creativecommons org licenses by 4 0
cc-by-sa           creativecommons  creativecommons org licenses by sa
cc-by-sa-3.0       creativecommons  creativecommons org licenses by sa 3 0
cc-by-sa-4.0       creativecommons  creativecommons org licenses by sa 4 0
cc-by-nc           creativecommons  creativecommons org licenses by nc
cc-by-nc-4.0       creativecommons  creativecommons org licenses by nc 4 0
cc-by-nd           creativecommons  creativecommons org licenses by nd
cc-by-nd-4.0       creativecommons  creativecommons org licenses by nd 4 0
cc-by-nc-sa        creativecommons  creativecommons org licenses by nc sa
cc-by-nc-sa-4.0    creativecommons  creativecommons org licenses by nc sa 4 0
cc-by-nc-nd        creativecommons  creativecommons org licenses by nc nd
cc-by-nc-nd-4.0    creativecommons  creativecommons org licenses by nc nd 4 0
"""

NAME_RULES = r"""
mit                mit              mit license
apache             apache           apache license
gpl                general          general public license
mit                mit              mit (licence|licen[sc]ed|style licen[sc]e)|(licen[sc]e|licencia|licenza|licensed under) mit
mit                expat            expat licen[sc]e
x11                x11              x11 licen[sc]e
apache             apache           apache (licence|software licen[sc]e|lizenz)|(licence|licencia) apache
gpl                general          general public licence
gpl                gpl              gnu gpl|gpl (licen[sc]ed?|lizenz)|(under the|licen[sc]e|licencia) gpl
gpl                publique|pública  licence publique générale|licencia pública general
lgpl               general          (lesser|library) general public licen[sc]e
lgpl               lgpl|lesser      lgpl|lesser gpl( licen[sc]e)?
agpl               affero|agpl      affero (general public licen[sc]e|gpl( licen[sc]e)?)|agpl
gfdl               documentation|gfdl  free documentation licen[sc]e|gfdl|licence de documentation libre
gfdl               dokumentation    gnu lizenz für freie dokumentation
bsd                bsd              bsd (style |like )?(licen[sc]ed?|lizenz)|(licen[sc]e|licencia) bsd
isc                isc              isc licen[sc]ed?|licen[sc]e isc
mpl                mozilla          mozilla public licen[sc]e
npl                netscape         netscape public licen[sc]e
epl                eclipse          eclipse public licen[sc]e
bsd-3-clause       eclipse          eclipse distribution licen[sc]e
cpl                common           common public licen[sc]e
cpal               attribution      common public attribution licen[sc]e
ipl                ibm              ibm public licen[sc]e
cddl               common|cddl      common development and distribution licen[sc]e|cddl licen[sc]e
spl                sun              sun public licen[sc]e
sissl              sun              sun industry standards source licen[sc]e
eupl               european|eupl    european union public licen[sc]e|eupl
cecill             cecill           cecill (free software )?licen[sc]e|licence cecill
artistic           artistic         artistic licen[sc]e as published|perl artistic licen[sc]e|under the artistic licen[sc]e
afl                academic         academic free licen[sc]e
osl                software         open software licen[sc]e
ecl                educational      educational community licen[sc]e
apsl               apple            apple public source licen[sc]e
ms-pl              microsoft|ms     microsoft public licen[sc]e|ms pl licen[sc]e
ms-rl              microsoft|ms     microsoft reciprocal licen[sc]e|ms rl licen[sc]e
rpl                reciprocal       reciprocal public licen[sc]e
qpl                q                q public licen[sc]e
upl-1.0            permissive       universal permissive licen[sc]e
bsl-1.0            boost            boost software licen[sc]e
blueoak-1.0.0      oak              blue oak model licen[sc]e
ncsa               ncsa             ncsa (open source )?licen[sc]e
nasa-1.3           nasa             nasa open source agreement
zlib               zlib             zlib (libpng )?licen[sc]e
libpng             libpng           libpng licen[sc]e
curl               curl             curl licen[sc]e
openssl            openssl|ssleay   (openssl|ssleay) licen[sc]e
oldap              openldap         openldap public licen[sc]e
postgresql         postgresql       postgresql licen[sc]e
sleepycat          sleepycat        sleepycat (public )?licen[sc]e
psf-2.0            python|psf       (python software foundation|psf) licen[sc]e
php                php              php licen[sc]e
ruby               ruby             ruby (s )?licen[sc]e
vim                vim              vim licen[sc]e
zpl                zope             zope public licen[sc]e
lppl               latex            latex project public licen[sc]e
ftl                freetype         freetype (project )?licen[sc]e
imagemagick        imagemagick      imagemagick licen[sc]e
icu                icu              icu licen[sc]e
unicode            unicode          unicode (inc )?licen[sc]e
w3c                w3c              w3c (software|document) (notice )?(and (document )?)?licen[sc]e
ofl                font             open font licen[sc]e
ufl                ubuntu           ubuntu font licen[sc]e
ipa                ipa              ipa font licen[sc]e
unlicense          unlicense        unlicense
wtfpl              wtfpl            wtfpl
beerware           beerware|beer    beer ?ware licen[sc]e
hippocratic        hippocratic      hippocratic licen[sc]e
sspl-1.0           server|sspl      server side public licen[sc]e|sspl (v ?)?1( 0)?
busl-1.1           business         business source licen[sc]e
elastic            elastic          elastic licen[sc]e
fsl                functional       functional source licen[sc]e
polyform           polyform         polyform (noncommercial|shield|strict|perimeter|small business|free trial)
commons-clause     commons          commons clause
openrail           openrail|rail    openrail( m)?|open rail m
classpath-exception  classpath      classpath exception
gcc-exception      gcc              gcc runtime library exception
llvm-exception     llvm             llvm exceptions?
odbl               database|odbl    open database licen[sc]e|odbl
odc-by             attribution|odc  open data commons attribution licen[sc]e|odc by
pddl               dedication       public domain dedication and licen[sc]e
cdla               community|cdla   community data license agreement|cdla (permissive|sharing)
ogl-uk             government       open government licen[sc]e
ogl-canada         canada           open government licen[sc]e (– )?canada
nlod               norwegian        norwegian licen[sc]e for open government data
etalab             ouverte          licence ouverte
lal                art              free art licen[sc]e|licence art libre
opl                publication      open publication licen[sc]e
cc0-1.0            cc0|zero         cc0|(cc|creative commons) zero
cc-by              cc|attribution   cc by( licen[sc]e)?|creative commons attribution
cc-by-sa           cc|attribution   cc by sa|(creative commons )?attribution share ?alike
cc-by-nc           cc|attribution   cc by nc|(creative commons )?attribution non ?commercial
cc-by-nd           cc|attribution   cc by nd|(creative commons )?attribution no ?deriv(s|atives)
cc-by-nc-sa        cc|attribution   cc by nc sa|(creative commons )?attribution non ?commercial share ?alike
cc-by-nc-nd        cc|attribution   cc by nc nd|(creative commons )?attribution non ?commercial no ?deriv(s|atives)
cc-by              commons          creative commons (namensnennung|atribución|reconocimiento|paternité)
cc-by-sa           namensnennung    (creative commons )?namensnennung weitergabe unter gleichen bedingungen
cc-by-nc           namensnennung    (creative commons )?namensnennung nicht ?kommerziell
cc-by-nd           namensnennung    (creative commons )?namensnennung keine ?bearbeitung(en)?
cc-by-sa           partage          (creative commons )?(attribution|paternité) partage dans les mêmes conditions
cc-by-nc           commerciale      (creative commons )?(attribution|paternité) pas d( |’)utilisation commerciale
cc-by-nd           modification     (creative commons )?(attribution|paternité) pas de modification
cc-by-sa           atribución|reconocimiento  (creative commons )?(atribución|reconocimiento) compartir ?igual
cc-by-nc           atribución|reconocimiento  (creative commons )?(atribución|reconocimiento) no ?comercial
cc-by-nd           atribución|reconocimiento  (creative commons )?(atribución|reconocimiento) sin ?(obra ?)?derivadas?
"""

HINT_RULES = r"""
creative-commons   commons          creative commons
public-domain      domain           (in|into|to) the public domain
public-domain      gemeinfrei       gemeinfrei
public-domain      domaine|dominio  dans le domaine public|(de|en el) dominio público
public-domain      restrictions     no known copyright restrictions
all-rights-reserved  reserved       all rights reserved
all-rights-reserved  vorbehalten    alle rechte vorbehalten
all-rights-reserved  droits         tous droits r(é|e)serv(é|e)s
all-rights-reserved  reservados     todos (los derechos|os direitos) reservados|reservados todos los derechos
all-rights-reserved  riservati      tutti i diritti (sono )?riservati
all-rights-reserved  voorbehouden   alle rechten voorbehouden
all-rights-reserved  zastrzeżone    wszelkie prawa zastrzeżone
all-rights-reserved  защищены       (В|в)се права защищены
some-rights-reserved  reserved      some rights reserved
proprietary        proprietary      proprietary (and confidential|licen[sc]e)|confidential and proprietary
proprietary        agreement        end user licen[sc]e agreement
non-commercial     only             for (personal (and )?)?non ?commercial (use|purposes) only
non-commercial     only             for (academic|research|educational) (use|purposes) only
no-redistribution  redistribute|redistribution  do not redistribute|redistribution is (not permitted|prohibited)
no-mining          mining           text and data mining (rights )?(is |are )?(reserved|prohibited)|including (those )?for text and data mining
"""

# (rule table, match confidence) pairs, in descending order of priority.
CONFIDENCE_TIERS = (
    (NEGATION_RULES, 0.0),
    (SPDX_TAG_RULES, 1.0),
    (LICENSE_TEXT_RULES, 0.98),
    (VERSIONED_NAME_RULES + URL_RULES, 0.9),
    (NAME_RULES, 0.75),
    (HINT_RULES, 0.5),
)
