"""Common names and titles in six scripts, used to detect and replace person names."""

NAMES = {
    "female_name": """
        alice amelia anna barbara camille carmen charlotte claire claudia elena elizabeth emily emma
        fatima francesca hannah ingrid isabel jane jennifer jessica julia karen laura linda lucía
        margaret maria maría marie mary monika nathalie olivia patricia priya sabine sarah sofia
        sophie susan ursula
        анна екатерина елена ирина мария наталья ольга светлана татьяна юлия
        άννα γεωργία ελένη κατερίνα μαρία σοφία
        خديجة زينب سارة عائشة فاطمة ليلى مريم
        अंजलि अनीता दीपिका प्रिया मीना राधा सुनीता
        丽 娜 娟 婷 芳 丽华 桂英 玉兰 秀英 美玲
    """.split(),
    "male_name": """
        ahmed alejandro andrew antonio carlos charles christopher daniel david françois george
        giovanni hans henry jacques james javier john josé joseph juan jürgen klaus luis matthew
        michael miguel mohammed paul peter philippe pierre rahul richard robert stefan steven
        thomas william wolfgang
        александр алексей андрей владимир дмитрий иван михаил николай павел сергей
        γιάννης γιώργος δημήτρης κώστας νίκος χρήστος
        إبراهيم أحمد خالد طارق محمد مصطفى يوسف
        अनिल अमित रमेश राजेश राहुल संजय सुरेश
        伟 军 勇 强 磊 国强 建军 建国 志强 文杰
    """.split(),
    "unisex_name": "alex casey jordan morgan riley robin женя саша".split(),
    "surname": """
        baker becker bennett carter castillo dubois ferrari fischer foster fournier garcia hayes
        hoffmann keller lambert mercier moreno navarro ortega reynolds romano sullivan wagner weber
        الحداد الخطيب الزهراني العتيبي القحطاني النجار
        गुप्ता जोशी पटेल यादव वर्मा शर्मा
        王 李 张 刘 陈 杨 黄 赵 吴 徐 孙 胡 朱 郭 罗 郑 梁 宋 韩 冯 邓 曹 彭
    """.split(),
}

# Titles, keyed by the kind of given name that follows them.
TITLES = {
    "female_name": "Mrs Ms Miss Frau Madame Mme Mlle Señora Sra Srta г-жа госпожа κυρία".split(),
    "male_name": "Mr Herr Herrn Monsieur Señor Sr г-н господин κύριος".split(),
    "unisex_name": "Dr Prof Mx".split(),
}

# Titles that precede a name in Arabic and Devanagari, and follow it in Chinese.
CASELESS_TITLES = {
    "السيدة": "female_name",
    "السيد": "male_name",
    "श्रीमती": "female_name",
    "श्री": "male_name",
}
HAN_TITLES = {"女士": "female_name", "小姐": "female_name", "先生": "male_name"}

# Gendered suffixes of Slavic and Greek surnames. The suffix is kept; only the stem is replaced.
GENDERED_SUFFIX_PATTERN = (
    r"(?<=...)(?:[оеё]ва?|ина?|ский|ская|[cs]k[ia]|[oe]va?|ος|ου|ης|η)$"
)

# Components of synthetic names per script: consonants, vowels, female suffixes and male suffixes.
PHONEMES_BY_SCRIPT = {
    "LATIN": ("bdfgklmnprstv", "aeiou", ("a", "ina", "ella"), ("o", "an", "ert")),
    "CYRILLIC": ("бвгдзклмнпрст", "аеиоу", ("а", "ина", "ия"), ("ий", "ан", "ей")),
    "GREEK": ("βγδθκλμνπρστφ", "αειο", ("α", "ία", "ούλα"), ("ος", "ης", "ας")),
    "ARABIC": ("بجدرزسفكلمن", "اوي", ("ة", "ية", "ى"), ("ان", "ير", "ود")),
    "DEVANAGARI": (
        "कगजतदनपबमरलवस",
        "ािुेो",
        ("ा", "िका", "िनी"),
        ("ेश", "ित", "ेंद्र"),
    ),
}
