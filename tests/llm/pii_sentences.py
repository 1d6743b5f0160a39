"""Held-out sentences that share no template with the training examples. PII spans are delimited by « and ».

All names, addresses, numbers and credentials are synthetic test data.
"""

PII_SENTENCES = {
    "telephone": (
        "Call «2025550143» now",
        "You can ring the desk on «020 7946 0958» until six.",
        "Leave a message at «(415) 555-0132» if nobody answers.",
        "My cell is «6175550199», text first.",
        "Rufen Sie mich unter «030 5550123» an.",
        "Appelez le «01 99 00 12 34» avant midi.",
        "The landlord's number, «312-555-0178», has changed.",
        "Fax the form to «646.555.0111» by Friday.",
        "Reach them on WhatsApp at «07700900123».",
        "Llama al «912 555 012» por la tarde.",
    ),
    "account": (
        "The refund went to checking account «000123456789».",
        "Their Mastercard «5500 0000 0000 0005» was declined.",
        "Meine Kontonummer lautet «1234567890».",
        "Wire the deposit to the bank, no. «98765432101».",
        "Charged to «4000-1234-5678-9011» yesterday.",
    ),
    "iban": (
        "Please transfer the rent to «GB82 WEST 1234 5698 7654 32» each month.",
        "Überweisung an «DE89370400440532013000», danke.",
        "Virement sur «FR14 2004 1010 0505 0001 3M02 606» reçu.",
        "Salary goes to «NL91ABNA0417164300».",
    ),
    "ssn": (
        "The form lists «219-09-9999» beside the signature.",
        "Employee with SSN «078051120» was rehired.",
        "Their Social Security no. is «219 09 9999».",
    ),
    "birthdate": (
        "He was born on «March 14, 1985»",
        "My birthday is «2 July 1990», by the way.",
        "Sie wurde am «3. Oktober 1971» geboren.",
        "Née le «12 février 1968» à Lyon.",
        "Nació el «5 de mayo de 1979» en Lima.",
        "Patient d.o.b. «04/11/62», admitted today.",
        "The twins were born «2004-08-30».",
        "Birthdate «Jan 3rd, 2001» per the passport.",
    ),
    "secret": (
        "my password is «hunter2go99»",
        "I reset the wifi passphrase to «Tr0ub4dor&3» last night.",
        "Das Passwort lautet «geheim2024!» und bleibt so.",
        "export DB_PASSWORD=«s3cr3tpass»",
        "Mon mot de passe est «soleil77x».",
        "Use the passcode «zq81kk0» at the gate.",
        "Log in as admin with password «letmein123».",
    ),
    "key": (
        "Authorization: Bearer «9f8e7d6c5b4a39281706f5e4d3c2b1a0»",
        "Someone pasted «ghp_0123456789abcdefghijABCDEFGHIJ012345» into the chat.",
        "Your API token «Zx81Lq0Pw7Rt5Yu3Io2Mn6Bv4Cd9» expires soon.",
    ),
    "name": (
        "Please call «Maria Gonzalez»",
        "Yesterday «Peter Holloway» missed the train.",
        "Kind regards, «Oluwaseun Adeyemi»",
        "«Tamsin Okoro» said that the oven was broken.",
        "The lease was signed by «Ingrid Vasquez-Lund».",
        "We met Mrs. «Pemberton» at the market.",
        "Ask «John F. Marlowe» about the keys.",
        "Mein Kollege «Jürgen Falkner» kommt später.",
        "Je m'appelle «Camille Rousselin».",
        "A parcel for «Thandiwe Marlbrook» arrived.",
        "Our neighbour «Kwame Lindqvist» keeps bees.",
        "The prize went to «Sarah Whitcombe» again.",
    ),
    "address": (
        "Deliveries go to «18 Larch Hill Road» on Mondays.",
        "They rent a flat at «221 Mulberry Court», second floor.",
        "Wir wohnen in der «Lindenstraße 44».",
        "Elle habite «7 avenue des Acacias» depuis peu.",
        "Su casa está en «Avenida del Puerto, 210».",
    ),
    "mailbox": (
        "Drop a line to «pat.lee at example dot org» any time.",
        "Questions go to «info(at)example.de».",
        "I am «sam [at] example [dot] net» these days.",
    ),
    "host": (
        "The login came from «2001:db8:3c4d:15::1a2f» at night.",
        "Blocked «2001:0db8:85a3:0000:0000:8a2e:0370:7334» twice.",
    ),
}

NON_PII_SENTENCES = (
    "The years 2019 2020 2021 2022 were dry",
    "Common name: Red Maple",
    "The treaty was signed on March 14, 1985.",
    "The shop opens again on 2 July 2031.",
    "We flew from New York to Buenos Aires.",
    "The Golden Gate Bridge was closed by fog.",
    "It is covered by the General Public License.",
    "They study at George Washington University.",
    "Serve the Black Forest Cake cold.",
    "About 1400000000 people live there.",
    "The parcel's tracking code is 9400111899223.",
    "Its ISBN is 978-3-16-148410-0.",
    "Upgrade to python3.12 or use utf8mb4 instead.",
    "The model number is XK4500B.",
    "A password must have eight letters.",
    "The secret is patience.",
    "The score went 25-23 21-25 15-13.",
    "The meeting runs from 09:30:00 to 11:15:00.",
    "Revenue rose from 120 000 to 135 500 euros.",
    "The file hashes to d41d8cd98f00b204e9800998ecf8427e.",
    "Look at the dot above the letter.",
    "Bake at 180 degrees for 25-30 minutes.",
    "Happy New Year to everyone!",
    "The log was last rotated 2024-03-01.",
)
